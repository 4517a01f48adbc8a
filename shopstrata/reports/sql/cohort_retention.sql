-- Activity of each first-purchase month's customers in the months since.
SELECT strftime(first_purchase, '%Y-%m') AS cohort_month,
       date_diff('month', first_purchase, purchased)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_customers, count(*) AS orders,
       sum(amount)::DECIMAL(18, 2) AS spend, min(size) AS cohort_customers,
       active_customers / cohort_customers AS retention
FROM paid_purchases
JOIN (
    SELECT customer_unique_id, min(purchased) AS first_purchase,
           count(*) OVER (PARTITION BY date_trunc('month', min(purchased))) AS size
    FROM paid_purchases
    GROUP BY customer_unique_id
) USING (customer_unique_id)
GROUP BY 1, 2
