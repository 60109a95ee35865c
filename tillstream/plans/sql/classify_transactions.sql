SELECT record_id, status, amount_usd FROM v_txns
