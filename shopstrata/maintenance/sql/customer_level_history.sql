-- Each customer's unbroken runs of monthly snapshots at one level.
SELECT customer_unique_id, min(snapshot_date) AS valid_from,
       nullif((max(snapshot_date) + INTERVAL 1 MONTH)::DATE, DATE '2018-10-01') AS valid_to,
       rfm_level, count(*) AS snapshots, max(snapshot_date) = DATE '2018-09-01' AS is_current
FROM (
    SELECT *,
           sum(opens::INT) OVER (PARTITION BY customer_unique_id ORDER BY snapshot_date) AS period
    FROM (
        SELECT *, lag(rfm_level) OVER c IS DISTINCT FROM rfm_level
                  OR lag(snapshot_date) OVER c + INTERVAL 1 MONTH < snapshot_date AS opens
        FROM monthly_rfm_snapshots
        WINDOW c AS (PARTITION BY customer_unique_id ORDER BY snapshot_date)
    )
)
GROUP BY customer_unique_id, period, rfm_level
