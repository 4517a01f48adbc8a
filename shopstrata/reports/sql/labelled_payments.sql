-- Each payment of the labelled sales once.
SELECT DISTINCT k_cluster, customer_unique_id, customer_state, customer_city, month_order, order_id,
                payment_sequential, payment_value
FROM label_sales
