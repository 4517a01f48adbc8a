-- Customers, orders and revenue per cluster, state and city, with subtotals.
SELECT CASE grouping(state, town) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END
           AS area_level,
       k_cluster, coalesce(state, '*') AS customer_state, coalesce(town, '*') AS city,
       count(DISTINCT customer_unique_id) AS customers, count(DISTINCT order_id) AS orders,
       sum(payment_value)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT *, customer_state AS state, trim(strip_accents(lower(customer_city)), ' ') AS town
    FROM labelled_payments
)
GROUP BY k_cluster, ROLLUP (state, town)
