-- Features under the starter scaling, with the nearest starter centroid.
SELECT z.*, k_cluster,
       sqrt((z_recency - at_r) ^ 2 + (z_monetary - at_m) ^ 2 + (z_frequency - at_f) ^ 2) AS distance
FROM (
    SELECT customer_unique_id,
           (round(ln(recency), 3) - 5.0) / 1.1 AS z_recency,
           (round(ln(monetary), 3) - 4.8) / 0.95 AS z_monetary,
           ((pow(frequency, -2.5) - 1) / -2.5 - 0.11) / 0.16 AS z_frequency
    FROM score_customers
    WHERE monetary > 0
) z JOIN starter_centroids ON true
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY distance, k_cluster) = 1
