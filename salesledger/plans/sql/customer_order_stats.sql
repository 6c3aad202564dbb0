WITH {{order_stats}}
SELECT customer_id, number_orders, total_amount, date_last_order FROM stats
