SELECT l.sales_order_detail_id, l.sales_order_id, strftime(o.order_date, '%Y-%m') AS order_month,
       o.order_date, o.status, o.customer_id, o.territory_id, l.product_id, p.category, p.subcategory,
       l.order_qty, l.line_total, c.standard_cost AS unit_cost,
       CAST(l.order_qty * c.standard_cost AS DECIMAL(38, 4)) AS cost,
       CAST(l.line_total - l.order_qty * c.standard_cost AS DECIMAL(38, 4)) AS margin
FROM salesorderdetail l
JOIN current_orders o USING (sales_order_id)
JOIN product p ON p.product_id = l.product_id
LEFT JOIN productcosthistory c ON c.product_cost_id = (
  SELECT arg_max(h.product_cost_id, (h.start_date, h.product_cost_id))
  FROM productcosthistory h
  WHERE h.product_id = l.product_id AND h.start_date <= o.order_date
)
