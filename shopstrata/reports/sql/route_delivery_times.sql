-- Transit and lateness per pair of seller state and customer state.
SELECT seller_state, customer_state, count(*) AS orders,
       count(*) FILTER (delivered > estimated) AS late_orders,
       median(epoch(delivered - handed_off)) AS median_transit_seconds,
       avg(epoch(estimated - delivered)) AS mean_accuracy_seconds
FROM (
    SELECT DISTINCT order_id, seller_state, customer_state, handed_off, delivered, estimated
    FROM parsed_orders
    JOIN order_items USING (order_id)
    JOIN sellers USING (seller_id)
    JOIN shop_customers USING (customer_id)
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY seller_state, customer_state
