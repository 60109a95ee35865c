WITH raw AS (FROM card_txns)
${transaction_terms}
