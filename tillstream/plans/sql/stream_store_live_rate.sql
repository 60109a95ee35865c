SELECT * FROM v_live_store
