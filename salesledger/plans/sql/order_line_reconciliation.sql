WITH {{current_orders}},
totals AS (SELECT sales_order_id, sum(line_total) AS total FROM salesorderdetail GROUP BY sales_order_id),
compared AS (
  SELECT sales_order_id, o.sales_order_id IS NULL AS no_order, t.total IS NULL AS no_lines, o.sub_total,
         CAST(coalesce(t.total, 0) AS DECIMAL(38, 4)) AS lines_total,
         CAST(coalesce(t.total, 0) - coalesce(o.sub_total, 0) AS DECIMAL(38, 4)) AS difference
  FROM totals t FULL JOIN current_orders o USING (sales_order_id)
)
SELECT sales_order_id,
       CASE WHEN no_order THEN 'missing_order' WHEN no_lines THEN 'missing_lines' ELSE 'amount_differs' END AS issue,
       sub_total, lines_total, difference
FROM compared
WHERE no_order OR difference <> 0
