-- Null keys, orphans and unused parents of the seven links.
WITH children AS (
    SELECT 'order_items.order_id' AS link, order_id AS key FROM order_items
    UNION ALL SELECT 'order_payments.order_id', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews.order_id', order_id FROM order_reviews
    UNION ALL SELECT 'order_items.product_id', product_id FROM order_items
    UNION ALL SELECT 'order_items.seller_id', seller_id FROM order_items
    UNION ALL SELECT 'shop_orders.customer_id', customer_id FROM shop_orders
    UNION ALL SELECT 'products.product_category_name', product_category_name FROM products
), parents AS (
    SELECT unnest(['order_items', 'order_payments', 'order_reviews']) || '.order_id' AS link,
           order_id AS key
    FROM shop_orders
    UNION ALL SELECT 'order_items.product_id', product_id FROM products
    UNION ALL SELECT 'order_items.seller_id', seller_id FROM sellers
    UNION ALL SELECT 'shop_orders.customer_id', customer_id FROM shop_customers
    UNION ALL SELECT 'products.product_category_name', product_category_name
    FROM category_translation
)
SELECT name AS link, count(c.link) AS child_rows,
       count(c.link) FILTER (c.key IS NULL) AS null_rows,
       count(c.key) FILTER (p.key IS NULL) AS orphan_rows,
       count(DISTINCT c.key) FILTER (p.key IS NULL) AS orphan_keys,
       count(p.link) FILTER (c.link IS NULL) AS unused_parents
FROM children c FULL JOIN parents p ON c.link = p.link AND c.key = p.key
RIGHT JOIN unnest([
    'order_items.order_id', 'order_payments.order_id', 'order_reviews.order_id',
    'order_items.product_id', 'order_items.seller_id', 'shop_orders.customer_id',
    'products.product_category_name'
]) AS links(name) ON name = coalesce(c.link, p.link)
GROUP BY name
