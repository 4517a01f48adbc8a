-- What each cap keeps, and the monetary cuts among those kept.
SELECT cap, count(kept) AS customers_kept, count(monetary) - count(kept) AS customers_removed,
       coalesce(sum(kept), 0)::DECIMAL(18, 2) AS spend_kept,
       quantile_cont(kept::DOUBLE, 1 / 3) AS lower_cut,
       quantile_cont(kept::DOUBLE, 2 / 3) AS upper_cut
FROM (
    SELECT cap, monetary, IF(monetary <= cap, monetary, NULL) AS kept
    FROM (SELECT unnest([500, 1000, 1500, 3000, 10000]) AS cap) LEFT JOIN customer_measures ON true
)
GROUP BY cap
