WITH {{customer_months}}
SELECT printf('%04d-%02d', first_mi // 12, first_mi % 12 + 1) AS cohort_month,
       CAST(mi - first_mi AS INTEGER) AS months_since, count(*) AS customers
FROM firsts GROUP BY 1, 2
