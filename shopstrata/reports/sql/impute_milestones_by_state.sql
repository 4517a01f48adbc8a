-- Milestones filled in turn with the state's median gap, or else everyone's.
WITH located AS (
    SELECT o.*, customer_state AS state
    FROM parsed_orders o LEFT JOIN shop_customers USING (customer_id)
    WHERE purchased IS NOT NULL
), approval AS (
    SELECT * EXCLUDE (gap), coalesce(approved, purchased + to_microseconds(coalesce(
        median(gap) FILTER (state IS NOT NULL) OVER (PARTITION BY state), median(gap) OVER ()
    )::BIGINT)) AS approved_at
    FROM (SELECT *, epoch_us(approved) - epoch_us(purchased) AS gap FROM located)
), handoff AS (
    SELECT * EXCLUDE (gap), coalesce(handed_off, approved_at + to_microseconds(coalesce(
        median(gap) FILTER (state IS NOT NULL) OVER (PARTITION BY state), median(gap) OVER ()
    )::BIGINT)) AS carrier_at
    FROM (SELECT *, epoch_us(handed_off) - epoch_us(approved_at) AS gap FROM approval)
), transit AS (
    SELECT *, coalesce(delivered, carrier_at + to_microseconds(coalesce(
        median(gap) FILTER (state IS NOT NULL) OVER (PARTITION BY state), median(gap) OVER ()
    )::BIGINT)) AS delivered_at
    FROM (SELECT *, epoch_us(delivered) - epoch_us(carrier_at) AS gap FROM handoff)
)
SELECT order_id, approved_at, carrier_at, delivered_at,
       (list_count([approved_at, carrier_at, delivered_at])
        - list_count([approved, handed_off, delivered]))::INT AS filled
FROM transit
