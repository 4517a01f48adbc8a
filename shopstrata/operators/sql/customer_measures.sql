-- Recency, frequency and monetary of every customer of the cleaned sales, before the cap.
SELECT customer_unique_id,
       floor(epoch(max(max(order_purchase_timestamp)) OVER () - max(order_purchase_timestamp))
             / 86400)::BIGINT + 1 AS recency,
       count(*) AS frequency,
       sum(payment_value)::DECIMAL(18, 2) AS monetary
FROM prepare_sales
GROUP BY customer_unique_id
