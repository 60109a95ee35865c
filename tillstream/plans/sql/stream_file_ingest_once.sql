WITH files AS (
    SELECT file_id, (SELECT count(*) FROM v_lines WHERE v_lines.file_id = txn_files.file_id AND place > 1) AS records,
        first_value(file_id) OVER (PARTITION BY file_name, content ORDER BY received_at, file_id) AS first_id
    FROM txn_files
)
SELECT file_id, CASE WHEN records = 0 THEN 'empty' WHEN first_id <> file_id THEN 'duplicate' ELSE 'loaded' END AS outcome,
    CASE WHEN outcome = 'duplicate' THEN first_id END AS original_file_id,
    CASE WHEN outcome = 'loaded' THEN records ELSE 0 END AS loaded_records
FROM files
