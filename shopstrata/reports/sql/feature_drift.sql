-- Shift of the mean and greatest gap between the cumulative shares of consecutive snapshots.
WITH later AS (
    SELECT snapshot_date, unnest(['recency', 'frequency', 'monetary']) AS measure,
           unnest([recency, frequency, monetary]::DOUBLE[]) AS value
    FROM monthly_rfm_snapshots
), shares AS (
    SELECT *, count(*) FILTER (is_old) OVER (p ORDER BY value) / count(*) FILTER (is_old) OVER p
              - count(*) FILTER (NOT is_old) OVER (p ORDER BY value)
                / count(*) FILTER (NOT is_old) OVER p AS gap
    FROM (
        SELECT *, false AS is_old FROM later
        UNION ALL SELECT (snapshot_date + INTERVAL 1 MONTH)::DATE, measure, value, true FROM later
    )
    WINDOW p AS (PARTITION BY snapshot_date, measure)
)
SELECT snapshot_date, measure, count(*) FILTER (is_old) AS customers_before,
       count(*) FILTER (NOT is_old) AS customers,
       (avg(value) FILTER (NOT is_old) - avg(value) FILTER (is_old))
           / nullif(stddev_pop(value) FILTER (is_old), 0) AS mean_shift,
       max(abs(gap)) AS max_share_gap
FROM shares
GROUP BY snapshot_date, measure
HAVING customers_before > 0 AND customers > 0
