-- The distinct buyers per category and month that the sketches estimate.
SELECT coalesce(name, '*') AS category, coalesce(month, '*') AS month_order, count(*) AS units,
       count(DISTINCT customer_unique_id) AS buyers
FROM (
    SELECT product_category_name_english AS name, strftime(purchased, '%Y-%m') AS month,
           customer_unique_id
    FROM paid_purchases
    JOIN distinct_items USING (order_id)
    JOIN products USING (product_id)
    JOIN category_translation USING (product_category_name)
)
GROUP BY CUBE (name, month)
