WITH {{customer_months}}
SELECT printf('%04d-%02d', mi // 12, mi % 12 + 1) AS order_month, count(*) AS customers,
       count(*) FILTER (WHERE mi = first_mi) AS new_customers,
       count(*) - count(*) FILTER (WHERE mi = first_mi) AS returning_customers
FROM firsts GROUP BY 1
