-- The levels of the wholesale orders' customers.
WITH measures AS (
    SELECT o_custkey,
           floor(epoch(max(max(o_orderdate)) OVER () - max(o_orderdate)) / 86400) + 1 AS recency,
           count(*) AS frequency, sum(o_totalprice::VARCHAR::DECIMAL(18, 2)) AS monetary
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND isfinite(o_totalprice)
    GROUP BY o_custkey
), scores AS (
    SELECT *, greatest(count(*) OVER () - 1, 1) AS span,
           4 - greatest(1, ceil(3 * (rank() OVER (ORDER BY recency) - 1) / span))
           + greatest(1, ceil(3 * (rank() OVER (ORDER BY frequency, o_custkey) - 1) / span))
           + greatest(1, ceil(3 * (rank() OVER (ORDER BY monetary) - 1) / span)) AS score
    FROM measures
    WHERE monetary <= 4000000
)
SELECT rfm_level, count(*) AS customers, sum(frequency)::BIGINT AS orders,
       sum(monetary)::DECIMAL(18, 2) AS spend, avg(recency) AS mean_recency
FROM (
    SELECT *, ['Bronze', 'Silver', 'Gold'][
        greatest(1, ceil(3 * (rank() OVER (ORDER BY score) - 1) / span))::INT] AS rfm_level
    FROM scores
)
GROUP BY rfm_level
