-- Categories without an exact translation, their lost sales and a loose match.
SELECT coalesce(p.product_category_name, '(none)') AS category,
       count(DISTINCT p.product_id) AS products, count(i.order_id) AS units,
       coalesce(sum(price), 0)::DECIMAL(18, 2) AS lost_revenue,
       (SELECT min(product_category_name_english) FROM category_translation t
        WHERE trim(lower(t.product_category_name), ' ') = trim(lower(p.product_category_name), ' ')
       ) AS suggested_english
FROM (FROM products ANTI JOIN category_translation USING (product_category_name)) p
LEFT JOIN distinct_items i USING (product_id)
GROUP BY p.product_category_name
