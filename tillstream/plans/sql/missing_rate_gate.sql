SELECT record_id, amount_usd, rate, amount_vnd FROM v_booked WHERE rate IS NOT NULL
