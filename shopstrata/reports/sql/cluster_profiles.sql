-- Size, spend, typical measures and levels per cluster.
SELECT k_cluster, count(*) AS customers, count(*) / sum(count(*)) OVER () AS customer_share,
       sum(monetary)::DECIMAL(18, 2) AS spend,
       sum(monetary)::DOUBLE / (sum(sum(monetary)) OVER ())::DOUBLE AS spend_share,
       avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
       avg(monetary::DOUBLE) AS mean_monetary,
       median(recency::DOUBLE) AS median_recency, median(monetary::DOUBLE) AS median_monetary,
       count(*) FILTER (rfm_level = 'Bronze') AS bronze,
       count(*) FILTER (rfm_level = 'Silver') AS silver,
       count(*) FILTER (rfm_level = 'Gold') AS gold
FROM assign_segments
GROUP BY k_cluster
