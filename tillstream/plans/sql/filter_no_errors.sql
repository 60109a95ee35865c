SELECT * FROM card_txns WHERE errors = ''
