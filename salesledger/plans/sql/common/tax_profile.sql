province_max AS (
    SELECT sp.state_province_id, sp.country_region_code, m.max_tax_rate
    FROM stateprovince sp
    LEFT JOIN (SELECT state_province_id, max(tax_rate) AS max_tax_rate FROM salestaxrate GROUP BY 1) m
      ON sp.state_province_id = m.state_province_id
),
tax_profile AS (
    SELECT country_region_code,
           CAST((2 * CAST(sum(max_tax_rate) * 10000 AS HUGEINT) + 1000 * count(max_tax_rate))
                // nullif(2000 * count(max_tax_rate), 0) AS DOUBLE) / 10 AS mean_tax_rate,
           CAST(((200 * count(max_tax_rate) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS perc_provinces_w_tax
    FROM province_max
    GROUP BY country_region_code
)
