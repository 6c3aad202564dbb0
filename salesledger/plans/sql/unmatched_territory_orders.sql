SELECT strftime(order_date, '%Y-%m') AS order_month, territory_id, count(*) AS order_rows,
       CAST(sum(total_due) AS DECIMAL(38,4)) AS total_due_sum
FROM salesorderheader o
WHERE NOT EXISTS (SELECT 1 FROM salesterritory t WHERE t.territory_id = o.territory_id)
GROUP BY 1, 2
