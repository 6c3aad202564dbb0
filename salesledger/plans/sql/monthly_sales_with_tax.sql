WITH {{monthly_sales}},
{{tax_profile}}
SELECT c.order_month, c.country_region_code, c.region, c.number_orders, c.number_customers,
       c.number_salespersons, c.total_amount, c.cumulative_total_with_tax,
       tp.mean_tax_rate, tp.perc_provinces_w_tax,
       CAST(rank() OVER (PARTITION BY c.country_region_code, c.region ORDER BY c.total_amount DESC) AS INTEGER)
           AS country_sales_rank
FROM cumulative c
LEFT JOIN tax_profile tp ON c.country_region_code = tp.country_region_code
WHERE c.country_region_code = 'US'
ORDER BY c.order_month ASC NULLS FIRST, c.country_region_code, c.region
