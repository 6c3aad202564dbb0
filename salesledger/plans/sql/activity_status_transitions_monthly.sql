WITH {{current_address}},
dated AS (
    SELECT customer_id, order_date, year(order_date) * 100 + month(order_date) AS k
    FROM salesorderheader WHERE order_date IS NOT NULL
),
months AS (SELECT k, max(order_date) AS mx FROM dated GROUP BY k),
as_of AS (SELECT a.k, max(b.mx) AS as_of FROM months a JOIN months b ON b.k <= a.k GROUP BY a.k),
members AS (
    SELECT i.customer_id
    FROM individual i
    JOIN contact c ON i.contact_id = c.contact_id
    JOIN customer_account ac ON i.customer_id = ac.customer_id
    JOIN cur ON i.customer_id = cur.customer_id
    WHERE ac.customer_type = 'I'
),
cm AS (
    SELECT customer_id, k, max(order_date) AS d FROM dated
    WHERE customer_id IN (SELECT customer_id FROM members) GROUP BY customer_id, k
),
grid AS (
    SELECT c.customer_id, a.k, a.as_of, max(c.d) AS last_order
    FROM as_of a JOIN cm c ON c.k <= a.k
    GROUP BY c.customer_id, a.k, a.as_of
),
status AS (
    SELECT k, as_of, last_order >= as_of - INTERVAL 365 DAY AS active,
           lag(last_order >= as_of - INTERVAL 365 DAY) OVER (PARTITION BY customer_id ORDER BY k) AS was_active
    FROM grid
)
SELECT lpad(CAST(a.k // 100 AS VARCHAR), 4, '0') || '-' || lpad(CAST(a.k % 100 AS VARCHAR), 2, '0') AS order_month,
       a.as_of AS as_of_date,
       count(s.k) AS known_customers,
       count(s.k) FILTER (WHERE s.active) AS active_customers,
       count(s.k) FILTER (WHERE NOT s.active) AS inactive_customers,
       count(s.k) FILTER (WHERE s.was_active IS NULL) AS new_customers,
       count(s.k) FILTER (WHERE s.was_active AND NOT s.active) AS lapsed_customers,
       count(s.k) FILTER (WHERE NOT s.was_active AND s.active) AS reactivated_customers
FROM as_of a LEFT JOIN status s ON s.k = a.k
GROUP BY a.k, a.as_of
ORDER BY order_month
