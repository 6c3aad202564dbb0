WITH baskets AS (SELECT DISTINCT sales_order_id, product_id FROM salesorderdetail WHERE order_qty > 0),
each AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT sales_order_id) FROM baskets)
         / (CAST(any_value(x.orders) AS DOUBLE) * any_value(y.orders)) AS lift
FROM baskets a
JOIN baskets b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
JOIN each x ON x.product_id = a.product_id
JOIN each y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
