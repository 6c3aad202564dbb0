WITH {{current_address}},
links AS (SELECT DISTINCT customer_id, address_id FROM customeraddress)
SELECT l.customer_id, l.address_id,
       CASE WHEN a.address_id IS NULL THEN 'missing_address'
            WHEN sp.state_province_id IS NULL THEN 'missing_province'
            ELSE 'missing_country' END AS reason,
       l.customer_id IN (SELECT customer_id FROM cur) AS has_current_address
FROM links l
LEFT JOIN address a ON l.address_id = a.address_id
LEFT JOIN stateprovince sp ON a.state_province_id = sp.state_province_id
LEFT JOIN countryregion cr ON sp.country_region_code = cr.country_region_code
WHERE a.address_id IS NULL OR sp.state_province_id IS NULL OR cr.country_region_code IS NULL
