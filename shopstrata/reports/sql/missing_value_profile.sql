-- Missing values per wide column in the window, before and after the fills.
WITH earlier AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM windowed_sales)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_before_fill
), gaps AS (
    SELECT column_name, count(*) OVER (PARTITION BY line) AS in_row
    FROM (
        UNPIVOT (SELECT row_number() OVER () AS line, COLUMNS(*) IS NULL FROM filled_sales)
        ON COLUMNS(* EXCLUDE (line)) INTO NAME column_name VALUE missing
    )
    WHERE missing
)
SELECT column_name, missing_before_fill, count(in_row) AS missing_after_fill,
       count(*) FILTER (in_row = 1) AS sole_cause_rows
FROM earlier LEFT JOIN gaps USING (column_name)
GROUP BY ALL
