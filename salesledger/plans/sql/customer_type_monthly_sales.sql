SELECT strftime(o.order_date, '%Y-%m') AS order_month, ac.customer_type,
       count(DISTINCT o.sales_order_id) AS number_orders,
       count(DISTINCT o.customer_id) AS number_customers,
       CAST(round(sum(o.total_due), 0) AS BIGINT) AS total_amount
FROM salesorderheader o JOIN customer_account ac ON o.customer_id = ac.customer_id
GROUP BY 1, 2
