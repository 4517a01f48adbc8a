-- Customers with the lowest recency score and the highest monetary score.
WITH favourites AS (
    SELECT customer_unique_id, product_category_name_english AS favourite_category
    FROM (
        SELECT DISTINCT customer_unique_id, order_id, order_item_id,
                        product_category_name_english, price
        FROM prepare_sales
    )
    GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY sum(price) DESC, favourite_category) = 1
), last_orders AS (
    SELECT customer_unique_id, order_id AS last_order_id, review_score AS last_review_score,
           order_accuracy_time < 0 AS last_order_late
    FROM prepare_sales
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id
        ORDER BY order_purchase_timestamp DESC, order_id DESC, review_score) = 1
)
SELECT *
FROM (SELECT customer_unique_id, recency, monetary FROM score_customers WHERE r = 1 AND m = 3)
JOIN favourites USING (customer_unique_id)
JOIN last_orders USING (customer_unique_id)
