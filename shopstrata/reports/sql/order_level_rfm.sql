-- Tertile scores on purchases and their real amounts.
WITH measures AS (
    SELECT customer_unique_id,
           floor(epoch(max(max(purchased)) OVER () - max(purchased))
                 / 86400)::BIGINT + 1 AS recency,
           count(*) AS frequency, sum(amount)::DECIMAL(18, 2) AS monetary
    FROM paid_purchases
    GROUP BY customer_unique_id
), scores AS (
    SELECT *, greatest(count(*) OVER () - 1, 1) AS span,
           4 - greatest(1, ceil(3 * (rank() OVER (ORDER BY recency) - 1) / span))::INT AS r,
           greatest(1, ceil(3 * (rank() OVER (ORDER BY frequency, customer_unique_id) - 1)
                            / span))::INT AS f,
           greatest(1, ceil(3 * (rank() OVER (ORDER BY monetary) - 1) / span))::INT AS m
    FROM measures
    WHERE monetary <= 1500
)
SELECT * EXCLUDE (span), concat(r, f, m) AS rfm_segment, r + f + m AS rfm_score,
       ['Bronze', 'Silver', 'Gold'][
           greatest(1, ceil(3 * (rank() OVER (ORDER BY r + f + m) - 1) / span))::INT] AS rfm_level
FROM scores
