-- Orders' lowest review scores by days of delay.
SELECT CASE WHEN delay IS NULL THEN 'unknown' WHEN delay <= -7 THEN 'very_early'
            WHEN delay <= 0 THEN 'on_time' WHEN delay <= 7 THEN 'late' ELSE 'very_late' END AS band,
       count(*) AS orders, avg(score) AS mean_score, avg((score <= 2)::INT) AS low_share,
       avg(delay) AS mean_delay_days
FROM (
    SELECT order_id, epoch(delivered - estimated) / 86400 AS delay, min(review_score) AS score
    FROM parsed_orders JOIN order_reviews USING (order_id)
    GROUP BY ALL
)
WHERE score IS NOT NULL
GROUP BY band
