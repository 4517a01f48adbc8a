-- Wide sales rows inside the purchase window, with their times parsed.
SELECT s.* REPLACE (
    purchased AS order_purchase_timestamp,
    approved AS order_approved_at,
    handed_off AS order_delivered_carrier_date,
    delivered AS order_delivered_customer_date,
    estimated AS order_estimated_delivery_date,
    l.parsed AS shipping_limit_date,
    c.parsed AS review_creation_date,
    a.parsed AS review_answer_timestamp
)
FROM denormalize_sales s
JOIN parsed_orders o ON o.order_id = s.order_id
LEFT JOIN valid_times l ON l.raw = s.shipping_limit_date
LEFT JOIN valid_times c ON c.raw = s.review_creation_date
LEFT JOIN valid_times a ON a.raw = s.review_answer_timestamp
WHERE purchased BETWEEN TIMESTAMP '2017-01-01' AND TIMESTAMP '2018-08-31'
