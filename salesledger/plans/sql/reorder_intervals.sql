WITH {{current_address}},
members AS (
    SELECT i.customer_id
    FROM individual i
    JOIN contact c ON i.contact_id = c.contact_id
    JOIN customer_account ac ON i.customer_id = ac.customer_id
    JOIN cur ON i.customer_id = cur.customer_id
    WHERE ac.customer_type = 'I'
),
order_days AS (
    SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS d
    FROM salesorderheader
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM members)
),
gaps AS (
    SELECT customer_id, d, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS gap FROM order_days
)
SELECT customer_id, count(*) AS order_days, min(d) AS first_order_day, max(d) AS last_order_day,
       median(gap)::DOUBLE AS median_gap_days, max(gap)::INTEGER AS max_gap_days,
       count(*) FILTER (WHERE gap > 365) AS gaps_over_window
FROM gaps
GROUP BY customer_id
