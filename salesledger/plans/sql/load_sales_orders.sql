SELECT *, strftime(order_date, '%Y-%m') AS order_month
FROM salesorderheader
WHERE order_date IS NOT NULL AND customer_id IS NOT NULL AND total_due = sub_total + tax_amt + freight
