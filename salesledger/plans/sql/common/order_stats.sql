stats AS (
    SELECT customer_id, count(*) AS number_orders,
           CAST(round(sum(total_due), 3) AS DECIMAL(38,3)) AS total_amount,
           max(order_date) AS date_last_order
    FROM salesorderheader
    GROUP BY customer_id
),
cutoff AS (
    SELECT max(order_date) - INTERVAL 365 DAY AS cutoff FROM salesorderheader
)
