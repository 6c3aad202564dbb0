SELECT contact_id,
       first_name || ' ' || last_name AS full_name,
       CASE WHEN title IS NOT NULL AND title <> '' THEN title || ' ' || last_name
            ELSE 'Dear ' || last_name END AS addressing_title
FROM contact
