WITH feed AS (
  SELECT DISTINCT sales_order_id, revision_number, strftime(order_date, '%Y-%m') AS order_month,
         strftime(modified_date, '%Y-%m') AS recorded_month, total_due
  FROM salesorderheader
),
cells AS (SELECT DISTINCT order_month, recorded_month FROM feed WHERE order_month IS NOT NULL),
ends AS (SELECT DISTINCT recorded_month AS month_end FROM feed),
known AS (
  SELECT month_end, sales_order_id,
         arg_max(struct_pack(m := order_month, amount := total_due), revision_number) AS latest
  FROM ends JOIN feed ON recorded_month <= month_end
  GROUP BY month_end, sales_order_id
),
sums AS (
  SELECT latest.m AS order_month, month_end AS recorded_month, count(*) AS orders, sum(latest.amount) AS amount
  FROM known GROUP BY 1, 2
),
totals AS (
  SELECT order_month, recorded_month, coalesce(orders, 0) AS known_orders,
         CAST(coalesce(amount, 0) AS DECIMAL(38, 4)) AS known_amount
  FROM cells LEFT JOIN sums USING (order_month, recorded_month)
)
SELECT *, CAST(known_amount - coalesce(lag(known_amount) OVER (PARTITION BY order_month ORDER BY recorded_month), 0)
               AS DECIMAL(38, 4)) AS change
FROM totals
