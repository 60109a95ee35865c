SELECT * FROM card_txns WHERE use_chip <> 'Online Transaction'
