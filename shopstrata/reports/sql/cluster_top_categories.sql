-- The five categories with the most revenue in each cluster.
SELECT k_cluster,
       (row_number() OVER (PARTITION BY k_cluster ORDER BY revenue DESC, category))::INT
           AS category_rank,
       category AS product_category_name_english, units, revenue,
       units / sum(units) OVER (PARTITION BY k_cluster)
           / (sum(units) OVER (PARTITION BY category) / sum(units) OVER ()) AS lift
FROM (
    SELECT k_cluster, category, count(*) AS units, sum(price)::DECIMAL(18, 2) AS revenue
    FROM (
        SELECT DISTINCT k_cluster, product_category_name_english AS category,
                        order_id, order_item_id, price
        FROM label_sales
    )
    GROUP BY ALL
)
QUALIFY category_rank <= 5
