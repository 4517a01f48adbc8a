-- Each customer's nearest starter centroid on 2018-08-01 and now, both under the current scaling.
WITH transformed AS (
    SELECT run, customer_unique_id, round(ln(recency), 3) AS lr, round(ln(monetary), 3) AS lm,
           IF(exponent = 0, ln(frequency), (pow(frequency, exponent) - 1) / exponent) AS bf
    FROM scored_runs JOIN boxcox_exponent ON true
    WHERE monetary > 0
), scaling AS (
    SELECT avg(lr) AS mean_r, avg(lm) AS mean_m, avg(bf) AS mean_f,
           stddev_pop(lr) AS sd_r, stddev_pop(lm) AS sd_m, stddev_pop(bf) AS sd_f
    FROM transformed
    WHERE run = 'usual'
), earlier AS (
    SELECT customer_unique_id,
           arg_min(k_cluster, ((lr - mean_r) / sd_r - at_r) ^ 2 + ((lm - mean_m) / sd_m - at_m) ^ 2
                              + ((bf - mean_f) / sd_f - at_f) ^ 2) AS from_cluster
    FROM transformed JOIN scaling ON true JOIN starter_centroids ON true
    WHERE run = 'earlier'
    GROUP BY ALL
)
SELECT from_cluster, k_cluster AS to_cluster, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_cluster) AS share
FROM earlier FULL JOIN assign_segments USING (customer_unique_id)
GROUP BY from_cluster, k_cluster
