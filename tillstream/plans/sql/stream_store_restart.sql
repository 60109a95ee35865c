SELECT partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(*) FILTER (accepted) AS stored_count, count(*) FILTER (NOT accepted) AS rejected_count,
    coalesce(sum(vnd) FILTER (accepted), 0) AS total_vnd
FROM v_messages GROUP BY partition_no
