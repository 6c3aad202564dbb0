WITH {{monthly_sales}},
indexed AS (
    SELECT order_month, country_region_code, region, total_amount,
           CAST(substr(order_month, 1, 4) AS INTEGER) * 12 + CAST(substr(order_month, 6, 2) AS INTEGER) - 1 AS mi
    FROM monthly WHERE order_month IS NOT NULL
)
SELECT a.order_month, a.country_region_code, a.region, a.total_amount,
       CAST(sum(b.total_amount) AS BIGINT) AS rolling_12_amount
FROM indexed a JOIN indexed b
  ON a.country_region_code = b.country_region_code AND a.region = b.region AND b.mi BETWEEN a.mi - 11 AND a.mi
GROUP BY 1, 2, 3, 4
