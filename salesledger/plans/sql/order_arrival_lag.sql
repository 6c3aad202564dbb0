SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS rows,
       count(*) FILTER (WHERE modified_date > order_date + INTERVAL 30 DAY) AS late_rows,
       CAST(max(floor((epoch_us(modified_date) - epoch_us(order_date)) / 86400000000.0)) AS BIGINT) AS max_lag_days
FROM salesorderheader
WHERE order_date IS NOT NULL
GROUP BY 1
