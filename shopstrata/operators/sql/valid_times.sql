-- Every text in a time column that is exactly a real yyyy-MM-dd HH:mm:ss, with its time.
SELECT DISTINCT raw, try_strptime(raw, '%Y-%m-%d %H:%M:%S') AS parsed
FROM (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS raw
    FROM shop_orders
    UNION ALL SELECT shipping_limit_date FROM order_items
    UNION ALL SELECT unnest([review_creation_date, review_answer_timestamp]) FROM order_reviews
)
WHERE strftime(parsed, '%Y-%m-%d %H:%M:%S') = raw AND year(parsed) BETWEEN 1 AND 9999
