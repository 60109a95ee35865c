SELECT record_id, ${fields}, amount_usd FROM v_txns WHERE usd > 0
