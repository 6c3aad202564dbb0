current_orders AS (
    SELECT sales_order_id, revision_number, order_date, status, online_order_flag, customer_id, sales_person_id,
           territory_id, sub_total, tax_amt, freight, total_due, comment, modified_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) AS rn
        FROM salesorderheader
    ) ranked
    WHERE rn = 1
)
