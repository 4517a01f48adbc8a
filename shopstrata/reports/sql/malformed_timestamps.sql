-- Time texts that are present but not valid.
SELECT table_name, column_name, order_id, raw_text, count(*) AS occurrences
FROM (
    SELECT 'shop_orders' AS table_name, column_name, order_id, raw_text
    FROM shop_orders UNPIVOT (raw_text FOR column_name IN (
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date))
    UNION ALL
    SELECT 'order_items', 'shipping_limit_date', order_id, shipping_limit_date FROM order_items
    UNION ALL
    SELECT 'order_reviews', column_name, order_id, raw_text
    FROM order_reviews UNPIVOT (
        raw_text FOR column_name IN (review_creation_date, review_answer_timestamp))
)
ANTI JOIN valid_times ON raw = raw_text
WHERE raw_text IS NOT NULL
GROUP BY ALL
