WITH flags AS MATERIALIZED (
    SELECT 'card_velocity_alerts' AS rule, record_id FROM (${card_velocity_alerts})
    UNION SELECT 'rapid_state_change', record_id FROM (${rapid_state_change})
    UNION SELECT 'duplicate_charge_suspects', record_id FROM (${duplicate_charge_suspects})
    UNION SELECT 'user_amount_outliers', record_id FROM (${user_amount_outliers})
), queue AS (
    SELECT record_id, list_append(list(rule), 'any') AS rules, count(*) = 1 AS sole FROM flags GROUP BY record_id
), judged AS (
    SELECT rule, y AS year, usd, sole, is_fraud = 'Yes' AS fraud, list_contains(rules, rule) AS flagged
    FROM v_txns LEFT JOIN queue USING (record_id), unnest(
        ['card_velocity_alerts', 'rapid_state_change', 'duplicate_charge_suspects', 'user_amount_outliers', 'any']
    ) AS all_rules (rule)
    WHERE txn_date IS NOT NULL AND is_fraud IN ('Yes', 'No')
)
SELECT rule, year, count(*) FILTER (fraud) AS fraud_count, count(*) FILTER (flagged) AS flagged_count,
    count(*) FILTER (flagged AND fraud) AS caught_count, count(*) FILTER (flagged AND fraud AND sole) AS sole_count,
    coalesce(sum(usd) FILTER (flagged AND fraud AND usd > 0), 0) AS caught_usd,
    caught_count / nullif(flagged_count, 0) AS "precision", caught_count / nullif(fraud_count, 0) AS recall
FROM judged GROUP BY rule, year
