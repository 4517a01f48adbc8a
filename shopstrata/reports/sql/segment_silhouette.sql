-- Mean silhouettes, with the summed squared distances to a cluster expanded into its sums.
WITH sums AS (
    SELECT k_cluster AS other, count(*) AS n, sum(z_recency) AS r, sum(z_monetary) AS m,
           sum(z_frequency) AS f, sum(z_recency ^ 2 + z_monetary ^ 2 + z_frequency ^ 2) AS squares
    FROM nearest_centroids
    GROUP BY k_cluster
), apart AS (
    SELECT customer_unique_id, k_cluster,
           min(total / nullif(n - 1, 0)) FILTER (other = k_cluster) AS a,
           min(total / n) FILTER (other <> k_cluster) AS b
    FROM (
        SELECT *, n * (z_recency ^ 2 + z_monetary ^ 2 + z_frequency ^ 2) + squares
                  - 2 * (z_recency * r + z_monetary * m + z_frequency * f) AS total
        FROM nearest_centroids JOIN sums ON true
    )
    GROUP BY customer_unique_id, k_cluster
)
SELECT k_cluster, count(*) AS customers, avg(s) AS mean_silhouette,
       count(*) FILTER (s < 0) AS negative_customers,
       sum(sum(s)) OVER () / sum(count(*)) OVER () AS overall_silhouette
FROM (SELECT k_cluster, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS s FROM apart)
GROUP BY k_cluster
