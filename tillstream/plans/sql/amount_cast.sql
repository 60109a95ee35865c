SELECT record_id, amount_usd FROM v_txns
