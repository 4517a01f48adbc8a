-- The six durations per purchase month, once per order or per review.
SELECT month_order, duration, count(*) AS observations, count(*) FILTER (taken < 0) AS negatives,
       avg(taken) AS mean_seconds, median(taken) AS median_seconds,
       quantile_cont(taken, 0.9::DOUBLE) AS p90_seconds
FROM (
    SELECT DISTINCT month_order, duration, taken, order_id,
           IF(duration LIKE 'review%', review_id, NULL),
           IF(duration LIKE 'review%', [review_creation_date, review_answer_timestamp], NULL)
    FROM prepare_sales UNPIVOT (taken FOR duration IN (
        order_process_time, order_delivery_time, order_accuracy_time, order_approved_time,
        review_send_time, review_answer_time))
)
GROUP BY month_order, duration
