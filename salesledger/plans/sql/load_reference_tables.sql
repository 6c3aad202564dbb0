SELECT 'customer_account' AS table_name, (SELECT count(*) FROM customer_account) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_account) d) AS rows_written
UNION ALL
SELECT 'individual' AS table_name, (SELECT count(*) FROM individual) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM individual) d) AS rows_written
UNION ALL
SELECT 'contact' AS table_name, (SELECT count(*) FROM contact) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM contact) d) AS rows_written
UNION ALL
SELECT 'customeraddress' AS table_name, (SELECT count(*) FROM customeraddress) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM customeraddress) d) AS rows_written
UNION ALL
SELECT 'address' AS table_name, (SELECT count(*) FROM address) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM address) d) AS rows_written
UNION ALL
SELECT 'stateprovince' AS table_name, (SELECT count(*) FROM stateprovince) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM stateprovince) d) AS rows_written
UNION ALL
SELECT 'countryregion' AS table_name, (SELECT count(*) FROM countryregion) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM countryregion) d) AS rows_written
UNION ALL
SELECT 'salesterritory' AS table_name, (SELECT count(*) FROM salesterritory) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM salesterritory) d) AS rows_written
UNION ALL
SELECT 'salestaxrate' AS table_name, (SELECT count(*) FROM salestaxrate) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM salestaxrate) d) AS rows_written
