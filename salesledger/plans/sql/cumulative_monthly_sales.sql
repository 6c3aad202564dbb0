WITH {{monthly_sales}}
SELECT * FROM cumulative
