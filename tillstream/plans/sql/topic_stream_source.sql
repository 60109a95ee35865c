SELECT partition_no, offset_no, arrived_at, CAST(octet_length(payload) AS INTEGER) AS payload_bytes FROM topic_messages
