-- Orders in every month from the first purchase to the last.
SELECT *, orders / avg(orders) OVER () AS volume_ratio
FROM (
    SELECT strftime(first_day, '%Y-%m') AS month_order, count(purchased) AS orders,
           count(*) FILTER (purchased BETWEEN TIMESTAMP '2017-01-01' AND TIMESTAMP '2018-08-31')
               AS window_orders
    FROM (
        SELECT unnest(generate_series(
            date_trunc('month', min(purchased)), max(purchased), INTERVAL 1 MONTH)) AS first_day
        FROM parsed_orders
    )
    LEFT JOIN parsed_orders ON date_trunc('month', purchased) = first_day
    GROUP BY ALL
)
