SELECT strftime(o.order_date, '%Y-%m') AS order_month, t.country_region_code, t.name AS region,
       count(DISTINCT o.sales_order_id) AS number_orders,
       count(DISTINCT o.sales_order_id) FILTER (WHERE o.online_order_flag) AS online_orders,
       (count(DISTINCT o.sales_order_id) FILTER (WHERE o.online_order_flag))::DOUBLE
           / count(DISTINCT o.sales_order_id) AS online_share
FROM salesorderheader o JOIN salesterritory t ON o.territory_id = t.territory_id
GROUP BY 1, 2, 3
