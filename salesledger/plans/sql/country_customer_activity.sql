WITH {{profile}}
SELECT country, count(*) AS customers,
       count(*) FILTER (WHERE customer_status = 'Active') AS active_customers,
       count(*) FILTER (WHERE customer_status = 'Inactive') AS inactive_customers,
       CAST(coalesce(sum(total_amount) FILTER (WHERE customer_status = 'Active'), 0) AS DECIMAL(38,3)) AS active_amount,
       CAST(coalesce(sum(total_amount) FILTER (WHERE customer_status = 'Inactive'), 0) AS DECIMAL(38,3)) AS inactive_amount
FROM prof_status
GROUP BY country
