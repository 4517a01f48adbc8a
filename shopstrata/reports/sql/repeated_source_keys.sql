-- Keys held by more than one row, and how many different rows hold them.
SELECT table_name, order_id, row_key, count(*) AS row_count, count(DISTINCT whole) AS versions,
       IF(versions = 1, 'resent', 'conflicting') AS kind
FROM (
    SELECT 'order_items' AS table_name, order_id, order_item_id::VARCHAR AS row_key,
           dense_rank() OVER (ORDER BY i) AS whole
    FROM order_items i
    UNION ALL
    SELECT 'order_payments', order_id, payment_sequential::VARCHAR, dense_rank() OVER (ORDER BY p)
    FROM order_payments p
    UNION ALL
    SELECT 'order_reviews', order_id, review_id, dense_rank() OVER (ORDER BY r) FROM order_reviews r
)
GROUP BY table_name, order_id, row_key
HAVING row_count > 1
