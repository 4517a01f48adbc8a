-- Scores over the purchases before each of twenty month starts.
WITH measures AS (
    SELECT midnight::DATE AS snapshot_date, customer_unique_id,
           floor(epoch(midnight - max(purchased)) / 86400)::BIGINT AS recency,
           count(*) AS frequency, sum(amount)::DECIMAL(18, 2) AS monetary,
           greatest(count(*) OVER (PARTITION BY midnight) - 1, 1) AS span
    FROM generate_series(TIMESTAMP '2017-02-01', TIMESTAMP '2018-09-01', INTERVAL 1 MONTH)
        AS snapshots(midnight)
    JOIN paid_purchases ON purchased < midnight
    GROUP BY midnight, customer_unique_id
    HAVING sum(amount) <= 1500
), scores AS (
    SELECT *,
           4 - greatest(1, ceil(3 * (rank() OVER (s ORDER BY recency) - 1) / span))::INT AS r,
           greatest(1, ceil(3 * (rank() OVER (s ORDER BY frequency, customer_unique_id) - 1)
                            / span))::INT AS f,
           greatest(1, ceil(3 * (rank() OVER (s ORDER BY monetary) - 1) / span))::INT AS m
    FROM measures
    WINDOW s AS (PARTITION BY snapshot_date)
)
SELECT * EXCLUDE (span), ['Bronze', 'Silver', 'Gold'][greatest(1, ceil(
    3 * (rank() OVER (PARTITION BY snapshot_date ORDER BY r + f + m) - 1) / span
))::INT] AS rfm_level
FROM scores
