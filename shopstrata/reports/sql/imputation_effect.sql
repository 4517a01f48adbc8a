-- Customers who differ between the runs with and without fills.
SELECT customer_unique_id, a.frequency AS frequency_filled, b.frequency AS frequency_unfilled,
       a.monetary AS monetary_filled, b.monetary AS monetary_unfilled,
       a.rfm_level AS level_filled, b.rfm_level AS level_unfilled
FROM score_customers a
FULL JOIN (FROM scored_runs WHERE run = 'unfilled') b USING (customer_unique_id)
WHERE (a.frequency, a.monetary, a.rfm_level) IS DISTINCT FROM (b.frequency, b.monetary, b.rfm_level)
