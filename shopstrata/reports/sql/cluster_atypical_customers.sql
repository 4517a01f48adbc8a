-- The twenty customers farthest from each centroid.
SELECT k_cluster,
       (row_number() OVER (PARTITION BY k_cluster ORDER BY distance DESC, customer_unique_id))::INT
           AS distance_rank,
       customer_unique_id, recency, frequency, monetary, distance
FROM nearest_centroids JOIN score_customers USING (customer_unique_id)
QUALIFY distance_rank <= 20
