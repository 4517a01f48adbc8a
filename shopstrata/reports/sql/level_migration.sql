-- Moves between levels from each snapshot to the next.
SELECT *, customers / sum(customers) OVER (PARTITION BY snapshot_date, from_level) AS share
FROM (
    SELECT snapshot_date, coalesce(a.rfm_level, 'absent') AS from_level,
           coalesce(b.rfm_level, 'absent') AS to_level, count(*) AS customers
    FROM (
        SELECT * REPLACE ((snapshot_date + INTERVAL 1 MONTH)::DATE AS snapshot_date)
        FROM monthly_rfm_snapshots
    ) a
    FULL JOIN monthly_rfm_snapshots b USING (snapshot_date, customer_unique_id)
    GROUP BY ALL
)
WHERE snapshot_date BETWEEN DATE '2017-03-01' AND DATE '2018-09-01'
