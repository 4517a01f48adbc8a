-- The orders with their five times parsed.
SELECT order_id, customer_id, order_status, p.parsed AS purchased, a.parsed AS approved,
       h.parsed AS handed_off, d.parsed AS delivered, e.parsed AS estimated
FROM shop_orders
LEFT JOIN valid_times p ON p.raw = order_purchase_timestamp
LEFT JOIN valid_times a ON a.raw = order_approved_at
LEFT JOIN valid_times h ON h.raw = order_delivered_carrier_date
LEFT JOIN valid_times d ON d.raw = order_delivered_customer_date
LEFT JOIN valid_times e ON e.raw = order_estimated_delivery_date
