-- Orders missing from the labelled sales, named after the step that follows their last one.
SELECT order_id,
       CASE WHEN order_id NOT IN (SELECT order_id FROM order_items) THEN 'no_items'
            WHEN reached < 10 THEN [
                'no_payment', 'no_review', 'unknown_product', 'unknown_customer',
                'unknown_seller', 'untranslated_category', 'outside_window', 'incomplete'
            ][reached - 1]
            WHEN monetary > 1500 THEN 'spend_above_cap'
            ELSE 'no_spend' END AS reason
FROM (SELECT order_id, max(step) AS reached FROM surviving_rows GROUP BY ALL)
JOIN shop_orders USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN customer_measures USING (customer_unique_id)
ANTI JOIN label_sales USING (order_id)
