SELECT partition_no, offset_no, readable, ${fields} FROM v_messages
