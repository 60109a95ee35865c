WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY y, m) AS month_count, list_distinct(list_filter(
        [trim(piece, E' \t\r\n') FOR piece IN string_split(errors, ',')], lambda piece: piece <> '')) AS reasons
    FROM v_txns
)
SELECT y AS year, m AS month, reason, count(*) AS txn_count, count(*) FILTER (len(reasons) = 1) AS sole_count,
    count(DISTINCT (user_id, card)) FILTER (has_card) AS card_count,
    coalesce(sum(usd) FILTER (usd > 0), 0) AS attempted_usd, count(*) / max(month_count) AS record_share
FROM (SELECT *, unnest(reasons) AS reason FROM listed) GROUP BY y, m, reason
