-- The appends that repeat one made at most ten minutes before.
WITH batches AS (
    SELECT stored_at, list_sort(list(CAST(to_json([${payment_fields}, amount_vnd]) AS VARCHAR))) AS contents,
        count(*) AS row_count, coalesce(sum(vnd), 0) AS excess_vnd
    FROM v_store GROUP BY stored_at
)
SELECT replay.stored_at, min(original.stored_at) AS original_at, replay.row_count, replay.excess_vnd
FROM batches AS replay JOIN batches AS original USING (contents)
WHERE original.stored_at < replay.stored_at AND original.stored_at >= replay.stored_at - INTERVAL 10 MINUTE
GROUP BY ALL
