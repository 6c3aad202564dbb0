WITH {{current_address}}
SELECT i.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email_address, cur.country
FROM individual i
JOIN contact c ON i.contact_id = c.contact_id
JOIN customer_account ac ON i.customer_id = ac.customer_id
JOIN cur ON i.customer_id = cur.customer_id
WHERE ac.customer_type = 'I'
  AND NOT EXISTS (SELECT 1 FROM salesorderheader o WHERE o.customer_id = i.customer_id)
