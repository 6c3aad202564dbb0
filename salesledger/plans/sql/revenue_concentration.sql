WITH per_customer AS (
    SELECT territory_id, CAST(year(order_date) AS INTEGER) AS order_year, customer_id, sum(total_due) AS amount
    FROM salesorderheader
    WHERE customer_id IS NOT NULL AND territory_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY territory_id, order_year ORDER BY amount DESC, customer_id ASC) AS rn,
           sum(amount) OVER (PARTITION BY territory_id, order_year) AS total_amount
    FROM per_customer
)
SELECT territory_id, order_year, customer_id AS top_customer_id,
       CAST(amount AS DECIMAL(38,4)) AS top_amount, CAST(total_amount AS DECIMAL(38,4)) AS total_amount,
       CASE WHEN total_amount <> 0 THEN amount::DOUBLE / total_amount::DOUBLE END AS top_share
FROM ranked WHERE rn = 1
