WITH {{current_orders}}
SELECT strftime(order_date, '%Y-%m') AS order_month, status, count(*) AS orders,
       CAST(sum(total_due) AS DECIMAL(38,4)) AS total_due_sum
FROM current_orders
GROUP BY 1, 2
