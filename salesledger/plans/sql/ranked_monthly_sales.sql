WITH {{monthly_sales}}
SELECT *, CAST(rank() OVER (PARTITION BY country_region_code, region ORDER BY number_orders DESC) AS INTEGER)
       AS country_sales_rank
FROM cumulative
