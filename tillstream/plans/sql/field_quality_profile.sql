WITH cells AS (
    SELECT field, cell, count(*) OVER (PARTITION BY field, cell) AS times
    FROM card_txns UNPIVOT INCLUDE NULLS (cell FOR field IN (${fields}))
), names AS (
    SELECT unnest(regexp_extract_all('${fields}', '\w+')) AS field
)
SELECT field, count(times) - count(cell) AS null_count, count(*) FILTER (cell = '') AS empty_count,
    count(*) FILTER (regexp_matches(cell, '^[ \t\r\n]|[ \t\r\n]$')) AS padded_count,
    count(DISTINCT cell) AS distinct_count, CAST(max(length(cell)) AS INTEGER) AS max_length,
    first(cell ORDER BY times DESC, cell) FILTER (cell <> '') AS top_value,
    coalesce(max(times) FILTER (cell <> ''), 0) AS top_count
FROM names LEFT JOIN cells USING (field) GROUP BY field
