-- Rows and orders after each step.
SELECT *, coalesce(lag(orders) OVER (ORDER BY step) - orders, 0) AS orders_lost
FROM (
    SELECT step::INT AS step,
           ['orders', 'items', 'payments', 'reviews', 'products', 'customers', 'sellers',
            'translation', 'window', 'complete'][step] AS stage,
           count(order_id) AS row_count, count(DISTINCT order_id) AS orders
    FROM range(1, 11) AS steps(step) LEFT JOIN surviving_rows USING (step)
    GROUP BY 1, 2
)
