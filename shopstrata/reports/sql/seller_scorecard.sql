-- Every seller's units, revenue, missed deadlines and mean of their orders' lowest scores.
WITH sold AS (
    SELECT seller_id, order_id, price, handed_off > parsed AS is_late
    FROM distinct_items
    JOIN parsed_orders USING (order_id)
    LEFT JOIN valid_times ON raw = shipping_limit_date
), rated AS (
    SELECT seller_id, avg(score) AS score
    FROM (
        SELECT seller_id, order_id, min(review_score) AS score
        FROM sold JOIN order_reviews USING (order_id)
        GROUP BY ALL
    )
    GROUP BY seller_id
)
SELECT seller_id, count(order_id) AS units, count(DISTINCT order_id) AS orders,
       coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue, count(is_late) AS timed_units,
       count(*) FILTER (is_late) AS late_units, min(score) AS mean_review_score
FROM sellers LEFT JOIN sold USING (seller_id) LEFT JOIN rated USING (seller_id)
GROUP BY seller_id
