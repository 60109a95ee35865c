SELECT record_id, y AS year, m AS month, d AS day, txn_date, txn_ts, amount_usd FROM v_txns
