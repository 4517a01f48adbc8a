-- Scores of the usual run, of one without fills, and of two whose window ends earlier.
WITH sales AS (
    SELECT 'usual' AS run, customer_unique_id, order_purchase_timestamp AS purchased, payment_value
    FROM prepare_sales
    UNION ALL
    SELECT 'unfilled', customer_unique_id, order_purchase_timestamp, payment_value
    FROM windowed_sales WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'earlier', customer_unique_id, order_purchase_timestamp, payment_value
    FROM prepare_sales WHERE order_purchase_timestamp <= TIMESTAMP '2018-08-01'
    UNION ALL
    SELECT 'backtest', customer_unique_id, order_purchase_timestamp, payment_value
    FROM prepare_sales WHERE order_purchase_timestamp <= TIMESTAMP '2018-08-31' - INTERVAL 90 DAY
), measures AS (
    SELECT run, customer_unique_id,
           floor(epoch(max(max(purchased)) OVER (PARTITION BY run) - max(purchased))
                 / 86400)::BIGINT + 1 AS recency,
           count(*) AS frequency, sum(payment_value)::DECIMAL(18, 2) AS monetary
    FROM sales
    GROUP BY run, customer_unique_id
), scores AS (
    SELECT *,
           4 - greatest(1, ceil(3 * (rank() OVER (g ORDER BY recency) - 1) / span))::INT AS r,
           greatest(1, ceil(3 * (rank() OVER (g ORDER BY frequency, customer_unique_id) - 1)
                            / span))::INT AS f,
           greatest(1, ceil(3 * (rank() OVER (g ORDER BY monetary) - 1) / span))::INT AS m
    FROM (
        SELECT *, greatest(count(*) OVER (PARTITION BY run) - 1, 1) AS span
        FROM measures WHERE monetary <= 1500
    )
    WINDOW g AS (PARTITION BY run)
)
SELECT * EXCLUDE (span), concat(r, f, m) AS rfm_segment, r + f + m AS rfm_score,
       ['Bronze', 'Silver', 'Gold'][greatest(1, ceil(
           3 * (rank() OVER (PARTITION BY run ORDER BY r + f + m) - 1) / span))::INT] AS rfm_level
FROM scores
