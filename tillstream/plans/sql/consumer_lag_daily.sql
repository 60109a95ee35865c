WITH closing AS (
    SELECT group_id, partition_no, CAST(committed_at AS DATE) AS commit_date, committed_at, next_offset
    FROM consumer_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, partition_no, commit_date ORDER BY committed_at DESC, next_offset DESC NULLS LAST) = 1
), ends AS (
    SELECT *, (
        SELECT max(offset_no) + 1 FROM topic_messages AS message
        WHERE message.partition_no = closing.partition_no AND arrived_at <= committed_at) AS end_offset
    FROM closing
)
SELECT *, CASE WHEN end_offset < next_offset THEN 0 ELSE end_offset - next_offset END AS offset_lag,
    coalesce(next_offset < lag(next_offset) OVER (PARTITION BY group_id, partition_no ORDER BY commit_date), false) AS rewound
FROM ends
