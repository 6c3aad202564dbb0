WITH {{current_orders}},
raw AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS total_rows,
           count(*) - count(DISTINCT (sales_order_id, revision_number)) AS repeat_rows,
           sum(total_due) AS raw_amount
    FROM salesorderheader GROUP BY 1
),
revised AS (
    SELECT order_month, count(*) AS revised_orders FROM (
        SELECT strftime(order_date, '%Y-%m') AS order_month, sales_order_id
        FROM salesorderheader GROUP BY 1, 2 HAVING count(DISTINCT revision_number) > 1
    ) r GROUP BY 1
),
cur_amount AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, sum(total_due) AS current_amount
    FROM current_orders GROUP BY 1
)
SELECT raw.order_month, raw.total_rows, raw.repeat_rows, coalesce(revised.revised_orders, 0) AS revised_orders,
       CAST(raw.raw_amount - coalesce(cur_amount.current_amount, 0) AS DECIMAL(38,4)) AS overstatement
FROM raw
LEFT JOIN revised ON raw.order_month IS NOT DISTINCT FROM revised.order_month
LEFT JOIN cur_amount ON raw.order_month IS NOT DISTINCT FROM cur_amount.order_month
