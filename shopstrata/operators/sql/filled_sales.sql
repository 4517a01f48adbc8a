-- The window's rows after the three milestone fills, each seeing the one before.
WITH approval AS (
    SELECT * REPLACE (coalesce(order_approved_at, order_purchase_timestamp + to_microseconds(
        (median(epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) OVER ())::BIGINT
    )) AS order_approved_at)
    FROM windowed_sales
), handoff AS (
    SELECT * REPLACE (coalesce(order_delivered_carrier_date, order_approved_at + to_microseconds(
        (median(epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at))
            OVER ())::BIGINT
    )) AS order_delivered_carrier_date)
    FROM approval
)
SELECT * REPLACE (coalesce(
    order_delivered_customer_date,
    order_delivered_carrier_date + to_microseconds(
        (median(epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date))
            OVER ())::BIGINT
    )
) AS order_delivered_customer_date)
FROM handoff
