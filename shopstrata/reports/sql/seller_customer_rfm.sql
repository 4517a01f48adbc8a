-- Each seller's buyers, scored among themselves.
WITH measures AS (
    SELECT seller_id, customer_unique_id,
           floor(epoch(max(max(purchased)) OVER () - max(purchased))
                 / 86400)::BIGINT + 1 AS recency,
           count(DISTINCT order_id) AS frequency,
           coalesce(sum(price), 0)::DECIMAL(18, 2) AS monetary,
           greatest(count(*) OVER (PARTITION BY seller_id) - 1, 1) AS span
    FROM paid_purchases JOIN distinct_items USING (order_id)
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id, customer_unique_id
)
SELECT * EXCLUDE (span),
       4 - greatest(1, ceil(3 * (rank() OVER (s ORDER BY recency) - 1) / span))::INT AS r,
       greatest(1, ceil(3 * (rank() OVER (s ORDER BY monetary) - 1) / span))::INT AS m
FROM measures
WINDOW s AS (PARTITION BY seller_id)
