SELECT contact_id,
       nullif(regexp_replace(title, '^\s+|\s+$', '', 'g'), '') AS title,
       nullif(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') AS first_name,
       nullif(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') AS last_name,
       lower(nullif(regexp_replace(email_address, '^\s+|\s+$', '', 'g'), '')) AS email_key,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits,
       modified_date
FROM contact
