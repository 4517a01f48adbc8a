-- Orders whose payments do not match their prices plus freight.
SELECT order_id, coalesce(due, 0)::DECIMAL(18, 2) AS billed,
       coalesce(got, 0)::DECIMAL(18, 2) AS paid,
       (paid - billed)::DECIMAL(18, 2) AS difference,
       CASE WHEN due IS NULL THEN 'no_items' WHEN got IS NULL THEN 'no_payment'
            WHEN difference > 0.01 THEN 'overpaid' WHEN difference < -0.01 THEN 'underpaid'
       END AS finding
FROM (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS due
    FROM distinct_items GROUP BY ALL
)
FULL JOIN (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS got
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY ALL
) USING (order_id)
WHERE finding IS NOT NULL
