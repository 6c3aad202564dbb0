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
    SELECT customer_id, k, last_order >= as_of - INTERVAL 365 DAY AS active FROM grid
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY k)
              - row_number() OVER (PARTITION BY customer_id, active ORDER BY k) AS island
    FROM status
),
islands AS (
    SELECT customer_id, active, min(k) AS from_k FROM numbered GROUP BY customer_id, active, island
),
bounded AS (
    SELECT customer_id, active, from_k,
           lead(from_k) OVER (PARTITION BY customer_id ORDER BY from_k) AS to_k
    FROM islands
)
SELECT customer_id,
       CASE WHEN active THEN 'Active' ELSE 'Inactive' END AS customer_status,
       lpad(CAST(from_k // 100 AS VARCHAR), 4, '0') || '-' || lpad(CAST(from_k % 100 AS VARCHAR), 2, '0') AS valid_from_month,
       lpad(CAST(to_k // 100 AS VARCHAR), 4, '0') || '-' || lpad(CAST(to_k % 100 AS VARCHAR), 2, '0') AS valid_to_month,
       to_k IS NULL AS is_current
FROM bounded
