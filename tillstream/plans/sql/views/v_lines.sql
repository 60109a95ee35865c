-- The cells of each record of each delivered file; record 1 is the header.
WITH files AS (
    SELECT file_id, received_at, list_filter(
        list_transform(
            regexp_extract_all(content, '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*\n?'),
            lambda line: regexp_replace(line, '\r?\n$', '')),
        lambda line: line <> '') AS lines
    FROM txn_files
), records AS (
    SELECT file_id, received_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM files
)
SELECT file_id, received_at, place, list_transform(
    regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
    lambda cell: CASE WHEN cell LIKE '"%' THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
        ELSE cell END) AS cells
FROM records
