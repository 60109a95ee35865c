WITH standard AS (
    SELECT ['User', 'Card', 'Year', 'Month', 'Day', 'Time', 'Amount', 'Use Chip', 'Merchant Name', 'Merchant City',
        'Merchant State', 'Zip', 'MCC', 'Errors?', 'Is Fraud?'] AS names
), headers AS (
    SELECT file_id, coalesce(cells, []) AS header, (FROM standard) AS names
    FROM txn_files LEFT JOIN (FROM v_lines WHERE place = 1) USING (file_id)
), counted AS (
    SELECT file_id, header, names, count(cells) AS record_count,
        count(*) FILTER (len(cells) < len(header)) AS short_count, count(*) FILTER (len(cells) > len(header)) AS long_count
    FROM headers LEFT JOIN (FROM v_lines WHERE place > 1) USING (file_id) GROUP BY ALL
), placed AS (
    SELECT *, [list_position(header, name) FOR name IN names IF list_contains(header, name)] AS places FROM counted
)
SELECT file_id, record_count, short_count, long_count,
    coalesce(array_to_string([name FOR name IN names IF NOT list_contains(header, name)], ','), '') AS missing_columns,
    coalesce(array_to_string([name FOR name IN header IF NOT list_contains(names, name)], ','), '') AS unknown_columns,
    places <> list_sort(places) AS reordered,
    list_has_all(header, ['Amount', 'Use Chip', 'Errors?', 'Is Fraud?']) AS usable
FROM placed
