WITH {{profile}}
SELECT customer_id, first_name, last_name, full_name, addressing_title, email_address, phone, account_number, customer_type, city, address_line1, address_line2, state, country, number_orders, total_amount, date_last_order, customer_status FROM prof_status
ORDER BY customer_id DESC
LIMIT 500
