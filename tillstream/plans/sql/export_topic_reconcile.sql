WITH sides AS (
    SELECT ${fields}, txn_date, 1 AS exported FROM v_txns
    UNION ALL
    SELECT ${fields}, txn_date, 0 FROM v_messages WHERE readable
), combinations AS (
    SELECT txn_date, sum(exported) AS e, sum(1 - exported) AS t FROM sides GROUP BY ${fields}, txn_date
)
SELECT txn_date, sum(e)::BIGINT AS export_count, sum(t)::BIGINT AS topic_count, sum(least(e, t))::BIGINT AS matched_count,
    sum(e - least(e, t))::BIGINT AS missing_count, sum(t - least(e, t))::BIGINT AS surplus_count
FROM combinations GROUP BY txn_date
