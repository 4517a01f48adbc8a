-- Orders with a purchase time and a known customer, and what was paid for each.
SELECT o.*, customer_unique_id, customer_state, coalesce(paid, 0) AS amount
FROM parsed_orders o
JOIN shop_customers USING (customer_id)
LEFT JOIN (
    SELECT order_id, sum(payment_value) AS paid
    FROM (SELECT DISTINCT * FROM order_payments)
    GROUP BY ALL
) USING (order_id)
WHERE purchased IS NOT NULL AND customer_unique_id IS NOT NULL
