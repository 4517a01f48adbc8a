-- Product volumes and ordered volume per English category.
SELECT product_category_name_english, count(*) AS products, count(volume) AS measured_products,
       median(volume) AS median_volume, max(volume) AS max_volume, sum(sold)::BIGINT AS units,
       coalesce(sum(sold * volume), 0) AS ordered_volume
FROM (
    SELECT product_category_name_english,
           product_length_cm * product_height_cm * product_width_cm AS cubed,
           IF(isnan(cubed), NULL, cubed) AS volume,
           (SELECT count(*) FROM distinct_items i WHERE i.product_id = p.product_id) AS sold
    FROM products p JOIN category_translation USING (product_category_name)
)
GROUP BY product_category_name_english
