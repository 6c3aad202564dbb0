SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST((epoch_us(max(order_date)) - epoch_us(min(order_date))) // 86400000000 AS BIGINT) AS tenure_days,
       count(DISTINCT strftime(order_date, '%Y-%m')) AS active_months
FROM salesorderheader
WHERE customer_id IS NOT NULL
GROUP BY customer_id
