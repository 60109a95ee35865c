WITH positions AS (
    FROM consumer_commits
    QUALIFY row_number() OVER (PARTITION BY group_id, partition_no ORDER BY committed_at DESC, next_offset DESC NULLS LAST) = 1
), offered AS (
    SELECT *, unnest((SELECT list(DISTINCT group_id) FROM consumer_commits)) AS group_id FROM topic_messages
)
SELECT group_id, partition_no, offset_no, try(decode(payload)) AS message_text
FROM offered LEFT JOIN positions USING (group_id, partition_no)
WHERE next_offset IS NULL OR offset_no >= next_offset
