SELECT ${payment_fields}, CAST(vnd AS VARCHAR) AS amount_vnd FROM v_backfill
