-- The rows of `raw` with year, month and day as whole numbers (y, m, d), their date and their moment.
SELECT *,
    try_cast(regexp_extract(year, '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1) AS INTEGER) AS y,
    try_cast(regexp_extract(month, '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1) AS INTEGER) AS m,
    try_cast(regexp_extract(day, '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1) AS INTEGER) AS d,
    CASE WHEN y BETWEEN 1900 AND 2099 AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
        THEN try_cast(y || '-' || m || '-' || d AS DATE) END AS txn_date,
    CASE WHEN regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
        THEN txn_date + try_cast(time || ':00' AS TIME) END AS txn_ts
FROM raw
