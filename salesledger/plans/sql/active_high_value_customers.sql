WITH {{profile}},
chosen AS (
    SELECT *,
           CASE WHEN strpos(address_line1, ' ') > 0 THEN substr(address_line1, 1, strpos(address_line1, ' ') - 1)
                ELSE address_line1 END AS split_part_no,
           CASE WHEN strpos(address_line1, ' ') > 0 THEN substr(address_line1, strpos(address_line1, ' ') + 1)
                ELSE address_line1 END AS split_part_street
    FROM prof_status
    WHERE customer_status = 'Active' AND country IN ('Canada', 'United States', 'Mexico')
      AND (total_amount >= 2500 OR number_orders >= 5)
)
SELECT customer_id, first_name, last_name, full_name, addressing_title, email_address, phone, account_number, customer_type, city, split_part_no AS address_no, split_part_street AS address_street, address_line2, state, country, number_orders, total_amount, date_last_order FROM chosen
ORDER BY country, state, date_last_order
