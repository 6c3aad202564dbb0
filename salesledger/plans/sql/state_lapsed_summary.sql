WITH {{profile}}
SELECT country, state, count(*) AS lapsed_customers,
       CAST(sum(total_amount) AS DECIMAL(38,3)) AS lapsed_amount,
       CAST(max(total_amount) AS DECIMAL(38,3)) AS largest_amount
FROM prof
WHERE date_last_order < (SELECT cutoff FROM cutoff)
GROUP BY country, state
ORDER BY lapsed_amount DESC, country, state
