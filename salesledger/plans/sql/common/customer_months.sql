pairs AS (
    SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS mi
    FROM salesorderheader
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
firsts AS (
    SELECT pairs.*, min(mi) OVER (PARTITION BY customer_id) AS first_mi FROM pairs
)
