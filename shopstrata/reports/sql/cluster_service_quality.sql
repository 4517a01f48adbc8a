-- Delivery and review figures per cluster, averaged per order first.
SELECT k_cluster, count(*) AS orders, avg((order_accuracy_time < 0)::INT) AS late_share,
       avg(order_process_time) AS mean_process_seconds,
       median(order_process_time) AS median_process_seconds,
       avg(score) AS mean_review_score, avg(answer) AS mean_answer_seconds
FROM (
    SELECT k_cluster, order_id, order_accuracy_time, order_process_time,
           avg(review_score) AS score, avg(review_answer_time) AS answer
    FROM (
        SELECT DISTINCT k_cluster, order_id, order_accuracy_time, order_process_time, review_id,
                        review_score, review_creation_date, review_answer_time
        FROM label_sales
    )
    GROUP BY ALL
)
GROUP BY k_cluster
