WITH {{profile}},
home AS (
    SELECT p.customer_id, cur.country_region_code AS home_country_code
    FROM prof p JOIN cur ON p.customer_id = cur.customer_id
)
SELECT h.customer_id, h.home_country_code, count(*) AS order_rows_abroad,
       CAST(sum(o.total_due) AS DECIMAL(38,4)) AS amount_abroad,
       count(DISTINCT t.country_region_code) AS countries_abroad
FROM salesorderheader o
JOIN salesterritory t ON o.territory_id = t.territory_id
JOIN home h ON o.customer_id = h.customer_id
WHERE t.country_region_code <> h.home_country_code
GROUP BY h.customer_id, h.home_country_code
