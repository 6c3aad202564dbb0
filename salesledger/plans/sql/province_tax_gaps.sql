WITH {{current_address}},
{{tax_profile}}
SELECT sp.state_province_id, sp.country_region_code, sp.name,
       (SELECT count(*) FROM cur WHERE cur.state_province_id = sp.state_province_id) AS resident_customers
FROM stateprovince sp
JOIN province_max pm ON sp.state_province_id = pm.state_province_id
WHERE pm.max_tax_rate IS NULL
