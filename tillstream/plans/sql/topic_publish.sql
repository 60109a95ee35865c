SELECT * EXCLUDE record_id FROM card_txns
