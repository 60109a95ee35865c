WITH RECURSIVE frauds AS (
    SELECT user_id, card, merchant_name, usd, is_fraud FROM v_txns WHERE has_card AND merchant_name <> ''
    WINDOW w AS (PARTITION BY merchant_name)
    QUALIFY 20 * count(CASE WHEN is_fraud = 'Yes' THEN 1 END) OVER w >= count(*) OVER w AND is_fraud = 'Yes'
), links AS (
    SELECT DISTINCT user_id, card, merchant_name FROM frauds
), neighbours AS (
    SELECT DISTINCT one.merchant_name, other.merchant_name AS neighbour FROM links AS one JOIN links AS other USING (user_id, card)
), reach(merchant_name, origin) AS (
    SELECT merchant_name, merchant_name FROM neighbours GROUP BY merchant_name HAVING merchant_name = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reach JOIN neighbours USING (merchant_name)
), placed AS (
    FROM frauds JOIN (SELECT merchant_name, min(origin) AS ring_id FROM reach GROUP BY merchant_name) USING (merchant_name)
), rings AS (
    SELECT ring_id, count(DISTINCT (user_id, card)) AS ring_cards, count(DISTINCT merchant_name) AS ring_merchants,
        coalesce(sum(usd) FILTER (usd > 0), 0) AS ring_usd
    FROM placed GROUP BY ring_id
)
SELECT DISTINCT user_id, card, rings.* FROM placed JOIN rings USING (ring_id)
