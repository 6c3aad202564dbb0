{{current_address}},
{{order_stats}},
prof AS (
    SELECT i.customer_id, c.first_name, c.last_name,
           c.first_name || ' ' || c.last_name AS full_name,
           CASE WHEN c.title IS NOT NULL AND c.title <> '' THEN c.title || ' ' || c.last_name
                ELSE 'Dear ' || c.last_name END AS addressing_title,
           c.email_address, c.phone, ac.account_number, ac.customer_type,
           cur.city, cur.address_line1, cur.address_line2, cur.state, cur.country,
           s.number_orders, s.total_amount, s.date_last_order
    FROM individual i
    JOIN contact c ON i.contact_id = c.contact_id
    JOIN customer_account ac ON i.customer_id = ac.customer_id
    JOIN cur ON i.customer_id = cur.customer_id
    JOIN stats s ON i.customer_id = s.customer_id
    WHERE ac.customer_type = 'I'
),
prof_status AS (
    SELECT prof.*,
           CASE WHEN date_last_order >= (SELECT cutoff FROM cutoff) THEN 'Active' ELSE 'Inactive' END AS customer_status
    FROM prof
)
