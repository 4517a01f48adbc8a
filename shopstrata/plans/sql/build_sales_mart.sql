-- Each item of a known order, with its largest-remainder share of the order's payments.
WITH order_cents AS (
    SELECT order_id, (100 * sum(payment_value))::HUGEINT AS cents
    FROM (SELECT DISTINCT * FROM order_payments)
    GROUP BY ALL
), weighed AS (
    SELECT *, coalesce(cents, 0) AS total,
           (100 * (greatest(price, 0)::DECIMAL(30, 2) + greatest(freight_value, 0)))::HUGEINT AS worth
    FROM distinct_items
    JOIN parsed_orders USING (order_id)
    LEFT JOIN order_cents USING (order_id)
), evened AS (
    SELECT *, if(sum(worth) OVER (PARTITION BY order_id) > 0, worth, 1) AS weight FROM weighed
), floored AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id) AS whole,
           (total * weight % whole + whole) % whole AS remainder,
           (total * weight - remainder) // whole AS floor_cents
    FROM evened
), shared AS (
    SELECT *, total - sum(floor_cents) OVER (PARTITION BY order_id) AS leftover,
           row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, order_item_id) AS turn
    FROM floored
)
SELECT order_id, order_item_id, coalesce(strftime(purchased, '%Y-%m'), 'unknown') AS month_order,
       customer_unique_id, product_id, seller_id, k_cluster, rfm_level, price, freight_value,
       ((floor_cents + (turn <= leftover)::INT)::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2) AS paid
FROM shared
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN assign_segments USING (customer_unique_id)
