SELECT partition_no, offset_no, ${fields} FROM v_messages
