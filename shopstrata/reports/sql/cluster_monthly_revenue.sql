-- Revenue of every cluster in every month of the window.
SELECT *,
       (sum(revenue) OVER (PARTITION BY k_cluster ORDER BY month_order))::DECIMAL(18, 2)
           AS running_revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month_order), 0)::DOUBLE
           AS month_share
FROM (
    SELECT k_cluster, month_order, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_unique_id) AS customers,
           coalesce(sum(payment_value), 0)::DECIMAL(18, 2) AS revenue
    FROM (
        SELECT k_cluster, strftime(DATE '2017-01-01' + to_months(i::INT), '%Y-%m') AS month_order
        FROM (SELECT DISTINCT k_cluster FROM labelled_payments), range(20) AS months(i)
    )
    LEFT JOIN labelled_payments USING (k_cluster, month_order)
    GROUP BY ALL
)
