-- A refund claims the latest purchase after which as many purchases as refunds came before it.
WITH entries AS (
    SELECT record_id, user_id, card, merchant_name, txn_ts, amount_usd,
        row_number() OVER w AS place, sum(sign(usd)) OVER w AS balance
    FROM v_txns WHERE has_card AND merchant_name <> '' AND txn_ts IS NOT NULL AND errors = '' AND usd <> 0
    WINDOW w AS (PARTITION BY user_id, card, merchant_name, abs(usd) ORDER BY txn_ts, usd DESC, record_id)
)
SELECT refund.record_id AS refund_id, -refund.amount_usd AS refund_usd, purchase.record_id AS purchase_id,
    date_diff('minute', purchase.txn_ts, refund.txn_ts) AS minutes_between
FROM (FROM entries WHERE amount_usd < 0) AS refund
LEFT JOIN entries AS purchase
    ON purchase.user_id = refund.user_id AND purchase.card = refund.card AND purchase.merchant_name = refund.merchant_name
    AND purchase.amount_usd = -refund.amount_usd AND purchase.balance = refund.balance + 1 AND purchase.place < refund.place
QUALIFY row_number() OVER (PARTITION BY refund.record_id ORDER BY purchase.place DESC) = 1
