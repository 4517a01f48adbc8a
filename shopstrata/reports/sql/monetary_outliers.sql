-- Customers above the cap, with their rank and share among all customers.
SELECT *, rank() OVER (ORDER BY monetary DESC) AS spend_rank,
       monetary::DOUBLE / nullif(sum(monetary) OVER (), 0)::DOUBLE AS spend_share
FROM customer_measures
QUALIFY monetary > 1500
