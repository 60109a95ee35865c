SELECT ${payment_fields}, CAST(vnd AS VARCHAR) AS amount_vnd, txn_date, vnd FROM v_backfill
