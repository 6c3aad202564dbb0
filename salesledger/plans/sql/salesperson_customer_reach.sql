WITH o AS (
    SELECT sales_person_id, year(order_date) AS order_year, customer_id, sales_order_id, total_due
    FROM salesorderheader
    WHERE sales_person_id IS NOT NULL AND order_date IS NOT NULL
),
y AS (
    SELECT sales_person_id, order_year,
           count(DISTINCT sales_order_id) AS number_orders,
           count(DISTINCT customer_id) AS number_customers,
           CAST(round(sum(total_due), 0) AS BIGINT) AS total_amount
    FROM o GROUP BY 1, 2
),
firsts AS (
    SELECT sales_person_id, order_year, count(*) AS new_customers
    FROM (SELECT sales_person_id, customer_id, min(order_year) AS order_year
          FROM o WHERE customer_id IS NOT NULL GROUP BY 1, 2) f
    GROUP BY 1, 2
),
totals AS (SELECT order_year, CAST(sum(total_amount) AS HUGEINT) AS year_amount FROM y GROUP BY 1)
SELECT y.sales_person_id, y.order_year, y.number_orders, y.number_customers,
       coalesce(f.new_customers, 0) AS new_customers, y.total_amount,
       CASE WHEN t.year_amount > 0
            THEN CAST((20000 * CAST(y.total_amount AS HUGEINT) + t.year_amount) // (2 * t.year_amount) AS DOUBLE) / 10000
       END AS revenue_share
FROM y
LEFT JOIN firsts f ON f.sales_person_id = y.sales_person_id AND f.order_year = y.order_year
JOIN totals t ON t.order_year = y.order_year
