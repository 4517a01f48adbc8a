-- Each ordered unit once.
SELECT DISTINCT * FROM order_items
