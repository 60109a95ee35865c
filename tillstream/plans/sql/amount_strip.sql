SELECT record_id, replace(amount, '$', '') AS amount FROM card_txns
