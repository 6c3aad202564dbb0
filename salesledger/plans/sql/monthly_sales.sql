WITH {{monthly_sales}}
SELECT order_month, country_region_code, region, number_orders, number_customers, number_salespersons, total_amount
FROM monthly
