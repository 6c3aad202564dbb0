WITH {{current_orders}}
SELECT * FROM current_orders
