-- The labelled sales' payments, each once, by cluster and type.
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY k_cluster), 0) AS revenue_share
FROM (
    SELECT k_cluster, payment_type, count(*) AS payments,
           sum(payment_value)::DECIMAL(18, 2) AS revenue,
           avg(payment_installments) AS mean_installments
    FROM (
        SELECT DISTINCT k_cluster, order_id, payment_sequential, payment_type,
                        payment_installments, payment_value
        FROM label_sales
    )
    GROUP BY k_cluster, payment_type
)
