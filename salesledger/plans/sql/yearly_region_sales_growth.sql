WITH y AS (
    SELECT CAST(year(o.order_date) AS INTEGER) AS order_year, t.country_region_code, t.name AS region,
           CAST(round(sum(o.total_due), 0) AS BIGINT) AS total_amount
    FROM salesorderheader o JOIN salesterritory t ON o.territory_id = t.territory_id
    WHERE o.order_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT y.*, p.total_amount AS previous_amount,
       CASE WHEN p.total_amount <> 0 THEN (y.total_amount - p.total_amount) / p.total_amount::DOUBLE END AS growth
FROM y LEFT JOIN y p
  ON p.country_region_code = y.country_region_code AND p.region = y.region AND p.order_year = y.order_year - 1
