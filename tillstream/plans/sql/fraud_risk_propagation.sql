-- A card is the list [user_id, card] and a merchant the list [merchant_name].
WITH RECURSIVE records AS (
    SELECT [user_id, card] AS holder, [merchant_name] AS merchant, is_fraud FROM v_txns WHERE has_card AND merchant_name <> ''
), edges AS MATERIALIZED (
    SELECT sender, receiver, count(*) / sum(count(*)) OVER (PARTITION BY sender) AS share
    FROM (SELECT holder AS sender, merchant AS receiver FROM records UNION ALL SELECT merchant, holder FROM records)
    GROUP BY sender, receiver
), seeds AS MATERIALIZED (
    SELECT holder AS node, 1 / count(*) OVER () AS mass FROM records WHERE is_fraud = 'Yes' GROUP BY holder
), walk(step, node, mass) AS (
    SELECT 0, sender, coalesce(max(mass), 0) FROM edges LEFT JOIN seeds ON sender = node GROUP BY sender
    UNION ALL
    SELECT step + 1, receiver, 0.85 * sum(walk.mass * share) + 0.15 * coalesce(max(seeds.mass), 0)
    FROM walk JOIN edges ON sender = walk.node LEFT JOIN seeds ON receiver = seeds.node
    WHERE step < 20 GROUP BY step, receiver
)
SELECT merchant[1] AS merchant_name, count(*) AS txn_count, max(mass) AS risk, max(mass) / count(*) AS risk_per_txn
FROM records JOIN walk ON node = merchant AND step = 20 GROUP BY merchant
