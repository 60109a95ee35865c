SELECT partition_no, offset_no, try(decode(payload)) AS message_text FROM topic_messages
