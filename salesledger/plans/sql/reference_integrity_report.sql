SELECT 'individual.customer_id' AS child, 'customer_account' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_account WHERE customer_account.customer_id = x.customer_id)) AS orphan_rows
FROM individual x WHERE x.customer_id IS NOT NULL
UNION ALL
SELECT 'customeraddress.customer_id' AS child, 'customer_account' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_account WHERE customer_account.customer_id = x.customer_id)) AS orphan_rows
FROM customeraddress x WHERE x.customer_id IS NOT NULL
UNION ALL
SELECT 'salesorderheader.customer_id' AS child, 'customer_account' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_account WHERE customer_account.customer_id = x.customer_id)) AS orphan_rows
FROM salesorderheader x WHERE x.customer_id IS NOT NULL
UNION ALL
SELECT 'individual.contact_id' AS child, 'contact' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM contact WHERE contact.contact_id = x.contact_id)) AS orphan_rows
FROM individual x WHERE x.contact_id IS NOT NULL
UNION ALL
SELECT 'customeraddress.address_id' AS child, 'address' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM address WHERE address.address_id = x.address_id)) AS orphan_rows
FROM customeraddress x WHERE x.address_id IS NOT NULL
UNION ALL
SELECT 'address.state_province_id' AS child, 'stateprovince' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM stateprovince WHERE stateprovince.state_province_id = x.state_province_id)) AS orphan_rows
FROM address x WHERE x.state_province_id IS NOT NULL
UNION ALL
SELECT 'salestaxrate.state_province_id' AS child, 'stateprovince' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM stateprovince WHERE stateprovince.state_province_id = x.state_province_id)) AS orphan_rows
FROM salestaxrate x WHERE x.state_province_id IS NOT NULL
UNION ALL
SELECT 'stateprovince.country_region_code' AS child, 'countryregion' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM countryregion WHERE countryregion.country_region_code = x.country_region_code)) AS orphan_rows
FROM stateprovince x WHERE x.country_region_code IS NOT NULL
UNION ALL
SELECT 'salesterritory.country_region_code' AS child, 'countryregion' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM countryregion WHERE countryregion.country_region_code = x.country_region_code)) AS orphan_rows
FROM salesterritory x WHERE x.country_region_code IS NOT NULL
UNION ALL
SELECT 'customer_account.territory_id' AS child, 'salesterritory' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM salesterritory WHERE salesterritory.territory_id = x.territory_id)) AS orphan_rows
FROM customer_account x WHERE x.territory_id IS NOT NULL
UNION ALL
SELECT 'salesorderheader.territory_id' AS child, 'salesterritory' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM salesterritory WHERE salesterritory.territory_id = x.territory_id)) AS orphan_rows
FROM salesorderheader x WHERE x.territory_id IS NOT NULL
