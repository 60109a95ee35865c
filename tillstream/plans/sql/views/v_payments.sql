FROM v_store WHERE vnd IS NOT NULL
