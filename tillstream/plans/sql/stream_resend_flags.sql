SELECT partition_no, offset_no, lag(partition_no) OVER w AS previous_partition_no, lag(offset_no) OVER w AS previous_offset_no,
    epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER w) AS gap_micros
FROM topic_messages WHERE octet_length(payload) > 0
WINDOW w AS (PARTITION BY payload ORDER BY arrived_at, partition_no, offset_no)
QUALIFY gap_micros <= 120000000
