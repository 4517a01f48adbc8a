-- The gaps between the purchases of customers who have several.
SELECT customer_unique_id, count(*) AS orders, min(gap)::BIGINT AS min_gap_seconds,
       median(gap) AS median_gap_seconds, max(gap)::BIGINT AS max_gap_seconds,
       epoch(max(latest) - max(purchased)) > max(gap) AS overdue
FROM (
    SELECT *, max(purchased) OVER () AS latest, epoch(purchased - lag(purchased) OVER (
        PARTITION BY customer_unique_id ORDER BY purchased, order_id)) AS gap
    FROM paid_purchases
)
GROUP BY customer_unique_id
HAVING count(*) > 1
