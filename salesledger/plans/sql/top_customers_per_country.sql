WITH {{profile}}
SELECT country, customer_rank, customer_id, full_name, number_orders, total_amount
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY total_amount DESC, customer_id ASC) AS INTEGER)
              AS customer_rank
    FROM prof
) ranked
WHERE customer_rank <= 10
