-- Quintile scores within the state of each customer's latest purchase.
WITH located AS (
    SELECT customer_unique_id, customer_state, recency, frequency, monetary,
           greatest(count(*) OVER (PARTITION BY customer_state) - 1, 1) AS span
    FROM order_level_rfm
    JOIN (
        SELECT customer_unique_id, coalesce(customer_state, 'unknown') AS customer_state
        FROM paid_purchases
        QUALIFY row_number() OVER (
            PARTITION BY customer_unique_id ORDER BY purchased DESC, order_id DESC) = 1
    ) USING (customer_unique_id)
)
SELECT * EXCLUDE (span),
       6 - greatest(1, ceil(5 * (rank() OVER (s ORDER BY recency) - 1) / span))::INT AS r,
       greatest(1, ceil(5 * (rank() OVER (s ORDER BY frequency, customer_unique_id) - 1)
                        / span))::INT AS f,
       greatest(1, ceil(5 * (rank() OVER (s ORDER BY monetary) - 1) / span))::INT AS m
FROM located
WINDOW s AS (PARTITION BY customer_state)
