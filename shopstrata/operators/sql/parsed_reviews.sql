-- The review rows with their two times parsed.
SELECT review_id, order_id, review_score, c.parsed AS created_at, a.parsed AS answered_at
FROM order_reviews
LEFT JOIN valid_times c ON c.raw = review_creation_date
LEFT JOIN valid_times a ON a.raw = review_answer_timestamp
