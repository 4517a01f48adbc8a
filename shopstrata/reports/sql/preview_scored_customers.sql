-- The first five scored customers by key.
SELECT (row_number() OVER (ORDER BY customer_unique_id))::INT AS row_position, *
FROM score_customers
QUALIFY row_position <= 5
