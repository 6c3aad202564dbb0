WITH m AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, sales_person_id,
           count(DISTINCT sales_order_id) AS number_orders,
           count(DISTINCT customer_id) AS number_customers,
           CAST(round(sum(total_due), 0) AS BIGINT) AS total_amount
    FROM salesorderheader
    WHERE sales_person_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY order_month ORDER BY total_amount DESC) AS INTEGER) AS month_rank FROM m
