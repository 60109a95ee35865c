SELECT * FROM card_txns WHERE is_fraud = 'No'
