-- The order id of every row that is left after each of the ten steps of cleaning.
WITH s2 AS (FROM shop_orders LEFT JOIN order_items USING (order_id)),
     s3 AS (FROM s2 JOIN order_payments USING (order_id)),
     s4 AS (FROM s3 JOIN order_reviews USING (order_id)),
     s5 AS (FROM s4 JOIN products USING (product_id)),
     s6 AS (FROM s5 JOIN shop_customers USING (customer_id)),
     s7 AS (FROM s6 JOIN sellers USING (seller_id))
SELECT 1 AS step, order_id FROM shop_orders
UNION ALL SELECT 2, order_id FROM s2
UNION ALL SELECT 3, order_id FROM s3
UNION ALL SELECT 4, order_id FROM s4
UNION ALL SELECT 5, order_id FROM s5
UNION ALL SELECT 6, order_id FROM s6
UNION ALL SELECT 7, order_id FROM s7
UNION ALL SELECT 8, order_id FROM denormalize_sales
UNION ALL SELECT 9, order_id FROM windowed_sales
UNION ALL SELECT 10, order_id FROM prepare_sales
