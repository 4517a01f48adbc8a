-- Each customer's features with the nearest starter centroid and the distance to it.
SELECT z.*, k_cluster,
       sqrt((z_recency - at_r) ^ 2 + (z_monetary - at_m) ^ 2 + (z_frequency - at_f) ^ 2) AS distance
FROM scale_features z JOIN starter_centroids ON true
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY distance, k_cluster) = 1
