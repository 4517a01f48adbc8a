-- What the usual run changes in the scores of the run on 2018-08-01.
SELECT customer_unique_id,
       CASE WHEN o.run IS NULL THEN 'inserted'
            WHEN n.run IS NULL THEN 'deleted'
            WHEN (o.frequency, o.monetary, o.rfm_segment, o.rfm_level)
               = (n.frequency, n.monetary, n.rfm_segment, n.rfm_level) THEN 'unchanged'
            ELSE 'updated' END AS action,
       o.rfm_level AS old_level, n.frequency, n.monetary, n.rfm_segment, n.rfm_level
FROM (FROM scored_runs WHERE run = 'earlier') o
FULL JOIN (FROM scored_runs WHERE run = 'usual') n USING (customer_unique_id)
