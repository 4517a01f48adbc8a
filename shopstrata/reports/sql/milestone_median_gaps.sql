-- Each gap from its start after the fills to its end as recorded.
SELECT gap, count(recorded - started) AS measured_rows,
       median(epoch(recorded - started)) AS median_seconds,
       count(ended) - count(recorded) AS filled_rows,
       count(order_id) - count(ended) AS unfilled_rows
FROM (VALUES ('approval'), ('handoff'), ('transit')) AS gaps(gap)
LEFT JOIN (
    SELECT order_id, unnest(['approval', 'handoff', 'transit']) AS gap,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date])
               AS started,
           unnest([order_approved_at, order_delivered_carrier_date, order_delivered_customer_date])
               AS ended,
           unnest([approved, handed_off, delivered]) AS recorded
    FROM filled_sales JOIN parsed_orders USING (order_id)
) USING (gap)
GROUP BY gap
