SELECT max(order_date) AS as_of, max(order_date) - INTERVAL 365 DAY AS cutoff FROM salesorderheader
