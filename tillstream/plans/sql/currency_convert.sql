SELECT record_id, amount_usd, vnd AS amount_vnd FROM v_txns
