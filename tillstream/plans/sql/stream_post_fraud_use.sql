SELECT payment.partition_no, payment.offset_no, user_id, card, payment.arrived_at, payment.amount_usd,
    max(fraud.arrived_at) AS last_fraud_at, count(*) AS fraud_count
FROM (FROM v_messages WHERE accepted AND has_card) AS payment
JOIN (FROM v_messages WHERE is_fraud = 'Yes') AS fraud USING (user_id, card)
WHERE fraud.arrived_at < payment.arrived_at AND fraud.arrived_at >= payment.arrived_at - INTERVAL 720 HOUR
GROUP BY ALL
