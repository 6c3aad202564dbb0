WITH {{current_address}}
SELECT strftime(o.order_date, '%Y-%m') AS order_month, cur.country_region_code, cur.country, cur.state,
       count(DISTINCT o.sales_order_id) AS number_orders,
       count(DISTINCT o.customer_id) AS number_customers,
       CAST(round(sum(o.total_due), 0) AS BIGINT) AS total_amount
FROM salesorderheader o
JOIN cur ON o.customer_id = cur.customer_id
GROUP BY 1, 2, 3, 4
