-- The likeliest exponent of frequency, on a coarse grid and then on two finer ones around the best.
WITH RECURSIVE counts AS (
    SELECT frequency::DOUBLE AS x, count(*) AS n
    FROM score_customers WHERE monetary > 0 GROUP BY ALL
), search(step, best) AS (
    SELECT 10000, 0::BIGINT
    UNION ALL
    SELECT step // 100, arg_max(tried, likelihood)
    FROM (
        SELECT step, tried,
               (tried / 1e4 - 1) * sum(n * ln(x)) - sum(n) / 2 * ln(sum(n * deviation ^ 2) / sum(n))
                   AS likelihood
        FROM (
            SELECT *, y - sum(n * y) OVER t / sum(n) OVER t AS deviation
            FROM (
                SELECT step, best + step * i AS tried, x, n,
                       IF(tried = 0, ln(x), (pow(x, tried / 1e4) - 1) / (tried / 1e4)) AS y
                FROM search, range(-60, 61) AS grid(i), counts
                WHERE step > 0 AND tried <= 100000
            )
            WINDOW t AS (PARTITION BY tried)
        )
        GROUP BY step, tried
    )
    GROUP BY step
)
SELECT best / 1e4 AS exponent FROM search WHERE step = 0
