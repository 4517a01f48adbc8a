-- Customers within the cap, numbered by frequency and key.
SELECT customer_unique_id, frequency,
       row_number() OVER (ORDER BY frequency, customer_unique_id) AS frequency_rank, f
FROM score_customers
