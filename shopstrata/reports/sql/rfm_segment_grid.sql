-- All 27 segments with their size, spend and typical measures.
SELECT rfm_segment, count(monetary) AS customers,
       coalesce(sum(monetary), 0)::DECIMAL(18, 2) AS spend,
       count(monetary) / nullif(sum(count(monetary)) OVER (), 0) AS customer_share,
       avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
       median(monetary::DOUBLE) AS median_monetary, min(rfm_level) AS rfm_level
FROM (SELECT concat(i // 9 + 1, i // 3 % 3 + 1, i % 3 + 1) AS rfm_segment FROM range(27) codes(i))
LEFT JOIN score_customers USING (rfm_segment)
GROUP BY rfm_segment
