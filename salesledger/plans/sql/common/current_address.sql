geo AS (
    SELECT sp.state_province_id, sp.country_region_code, sp.name AS province_name, cr.name AS country_name
    FROM stateprovince sp JOIN countryregion cr ON sp.country_region_code = cr.country_region_code
),
candidates AS (
    SELECT ca.customer_id, a.address_id, a.city, a.address_line1, a.address_line2, a.modified_date,
           g.state_province_id, g.country_region_code, g.province_name, g.country_name
    FROM customeraddress ca
    JOIN address a ON ca.address_id = a.address_id
    JOIN geo g ON a.state_province_id = g.state_province_id
),
cur AS (
    SELECT customer_id, address_id, city, address_line1, coalesce(address_line2, '') AS address_line2,
           rpad(province_name, 20, ' ') AS state, country_name AS country,
           country_region_code, state_province_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY modified_date DESC, address_id DESC) AS rn
        FROM candidates
    ) ranked
    WHERE rn = 1
)
