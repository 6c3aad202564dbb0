WITH {{current_orders}},
sales_lines AS ({{sales_lines}})
SELECT order_month, category,
       CAST(sum(order_qty) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(38, 4)) AS revenue,
       CAST(coalesce(sum(line_total) FILTER (unit_cost IS NULL), 0) AS DECIMAL(38, 4)) AS uncosted_revenue,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(38, 4)) AS cost,
       CAST(coalesce(sum(margin), 0) AS DECIMAL(38, 4)) AS margin,
       CAST(sum(margin) AS DOUBLE) / nullif(CAST(sum(line_total) FILTER (unit_cost IS NOT NULL) AS DOUBLE), 0) AS margin_rate
FROM sales_lines
GROUP BY order_month, category
