SELECT record_id, txn_ts, valid_from, rate, amount_vnd, rate IS NULL AS pending FROM v_booked
