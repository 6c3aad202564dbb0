WITH {{current_address}}
SELECT customer_id, address_id, city, address_line1, address_line2, state, country FROM cur
