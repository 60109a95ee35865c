SELECT ${payment_fields}, vnd AS amount_vnd FROM v_backfill
