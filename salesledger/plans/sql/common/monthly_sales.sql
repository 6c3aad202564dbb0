monthly AS (
    SELECT strftime(o.order_date, '%Y-%m') AS order_month, t.country_region_code, t.name AS region,
           count(DISTINCT o.sales_order_id) AS number_orders,
           count(DISTINCT o.customer_id) AS number_customers,
           count(DISTINCT o.sales_person_id) AS number_salespersons,
           CAST(round(sum(o.total_due), 0) AS BIGINT) AS total_amount
    FROM salesorderheader o JOIN salesterritory t ON o.territory_id = t.territory_id
    GROUP BY 1, 2, 3
),
cumulative AS (
    SELECT *, CAST(sum(total_amount) OVER (
               PARTITION BY country_region_code, region ORDER BY order_month ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_total_with_tax
    FROM monthly
)
