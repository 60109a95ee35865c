SELECT ${fields} FROM v_records
