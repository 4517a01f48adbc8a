-- Customers with more sales rows than orders, and what they really paid.
SELECT customer_unique_id, frequency, monetary, true_orders, true_paid,
       (monetary - true_paid)::DECIMAL(18, 2) AS excess_spend,
       monetary > 1500 AND true_paid <= 1500 AS wrongly_capped
FROM customer_measures
JOIN (
    SELECT customer_unique_id, count(DISTINCT order_id) AS true_orders,
           sum(payment_value)::DECIMAL(18, 2) AS true_paid
    FROM (
        SELECT DISTINCT customer_unique_id, order_id, payment_sequential, payment_value
        FROM prepare_sales
    )
    GROUP BY ALL
) USING (customer_unique_id)
WHERE frequency > true_orders
