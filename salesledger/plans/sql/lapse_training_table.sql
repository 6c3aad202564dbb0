WITH {{current_orders}},
feed AS (
  SELECT DISTINCT sales_order_id, revision_number, customer_id, order_date, total_due, modified_date FROM salesorderheader
),
snapshots AS (
  SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date) - INTERVAL 365 DAY, INTERVAL 1 MONTH)) AS s
  FROM feed
),
known AS (
  SELECT s, unnest(arg_max(struct_pack(customer_id, order_date, total_due), revision_number))
  FROM snapshots JOIN feed ON modified_date < s
  GROUP BY s, sales_order_id
)
SELECT strftime(s, '%Y-%m') AS snapshot_month, customer_id,
       count(*) FILTER (order_date >= s - INTERVAL 90 DAY) AS orders_90,
       count(*) FILTER (order_date >= s - INTERVAL 365 DAY) AS orders_365,
       count(*) AS orders_all,
       CAST(sum(total_due) FILTER (order_date >= s - INTERVAL 365 DAY) AS DECIMAL(38, 4)) AS amount_365,
       CAST(floor(date_diff('microsecond', max(order_date), s) / 86400000000) AS BIGINT) AS days_since_last,
       NOT EXISTS (
         SELECT 1 FROM current_orders o
         WHERE o.customer_id = k.customer_id AND o.order_date >= k.s AND o.order_date <= k.s + INTERVAL 365 DAY
       ) AS lapsed
FROM known k
WHERE order_date < s AND customer_id IS NOT NULL
GROUP BY s, customer_id
HAVING max(order_date) >= s - INTERVAL 365 DAY
