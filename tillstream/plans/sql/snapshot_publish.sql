SELECT coalesce(COLUMNS(* EXCLUDE stored_at), '') FROM stored_payments
