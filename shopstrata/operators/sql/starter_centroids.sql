-- The clusters of the starter model.
SELECT k_cluster, at_r::DOUBLE AS at_r, at_m::DOUBLE AS at_m, at_f::DOUBLE AS at_f
FROM (VALUES (0, -1.7, -0.3, -0.5), (1, -0.9, 1.2, 1.5), (2, 0.4, -0.5, -0.7), (3, 0.5, 0.8, 1.4))
    AS centroids(k_cluster, at_r, at_m, at_f)
