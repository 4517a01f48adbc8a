-- Customers scored without the window's last 90 days, and what they bought in those days.
WITH later AS (
    SELECT customer_unique_id, sum(payment_value) AS paid
    FROM (
        SELECT DISTINCT customer_unique_id, order_id, payment_sequential, payment_value
        FROM prepare_sales
        WHERE order_purchase_timestamp > TIMESTAMP '2018-08-31' - INTERVAL 90 DAY
    )
    GROUP BY ALL
), graded AS (
    SELECT unnest(['r', 'f', 'm', 'rfm_level']) AS score,
           unnest([r::VARCHAR, f::VARCHAR, m::VARCHAR, rfm_level]) AS grade, paid
    FROM scored_runs LEFT JOIN later USING (customer_unique_id)
    WHERE run = 'backtest'
)
SELECT score, grade, count(*) AS customers, count(paid) AS returned,
       coalesce(sum(paid), 0)::DECIMAL(18, 2) AS later_spend, returned / customers AS return_rate,
       return_rate / nullif((SELECT count(paid) / count(*) FROM graded), 0) AS lift
FROM graded
GROUP BY score, grade
