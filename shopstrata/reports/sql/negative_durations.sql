-- Gaps that end before they start.
SELECT *, epoch(ended_at - started_at)::BIGINT AS gap_seconds
FROM (
    SELECT order_id, unnest(['approval', 'handoff', 'transit', 'process']) AS gap,
           unnest([purchased, approved, handed_off, purchased]) AS started_at,
           unnest([approved, handed_off, delivered, delivered]) AS ended_at
    FROM parsed_orders
)
WHERE ended_at < started_at
