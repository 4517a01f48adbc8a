-- Interpolated tertile edges of four measures, and the customers between them.
WITH placed AS (
    SELECT unnest(['recency', 'monetary', 'rfm_score', 'frequency_rank']) AS measure,
           unnest([recency, monetary, rfm_score, k.frequency_rank]::DOUBLE[]) AS value,
           unnest([4 - r, m, list_position(['Bronze', 'Silver', 'Gold'], rfm_level), s.f])
               AS placed_in
    FROM score_customers s JOIN frequency_rank k USING (customer_unique_id)
)
SELECT measure, bin::INT AS bin, edges[bin] AS lower_edge, edges[bin + 1] AS upper_edge,
       (SELECT count(*) FROM placed p WHERE p.measure = e.measure AND placed_in = bin) AS customers
FROM (SELECT measure, quantile_cont(value, [0, 1 / 3, 2 / 3, 1]) AS edges
      FROM placed GROUP BY ALL) e,
     range(1, 4) AS bins(bin)
