WITH links AS (
    SELECT DISTINCT ca.customer_id, ca.address_id, a.modified_date AS valid_from
    FROM customeraddress ca JOIN address a ON ca.address_id = a.address_id
)
SELECT customer_id, address_id, valid_from,
       lead(valid_from) OVER w AS valid_to,
       lead(address_id) OVER w IS NULL AS is_current
FROM links
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, address_id)
