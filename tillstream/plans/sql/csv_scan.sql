SELECT file_id, ${fields} FROM v_records
