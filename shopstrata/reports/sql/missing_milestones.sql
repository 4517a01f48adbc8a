-- Orders by status and by the milestones that they lack.
SELECT *, orders / sum(orders) OVER (PARTITION BY order_status) AS status_share
FROM (
    SELECT coalesce(order_status, 'unknown') AS order_status, approved IS NULL AS no_approval,
           handed_off IS NULL AS no_carrier, delivered IS NULL AS no_delivery, count(*) AS orders
    FROM parsed_orders
    GROUP BY 1, 2, 3, 4
)
QUALIFY no_approval OR no_carrier OR no_delivery
