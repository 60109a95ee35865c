WITH attempts AS (FROM v_messages WHERE has_card AND merchant_name <> '' AND usd > 0)
SELECT failure.partition_no, failure.offset_no, failure.amount_usd,
    retry.partition_no AS retry_partition_no, retry.offset_no AS retry_offset_no, retry.arrived_at AS retry_at
FROM (FROM attempts WHERE errors <> '') AS failure
LEFT JOIN (FROM attempts WHERE errors = '') AS retry
    ON retry.user_id = failure.user_id AND retry.card = failure.card AND retry.merchant_name = failure.merchant_name
    AND retry.usd = failure.usd AND retry.arrived_at BETWEEN failure.arrived_at AND failure.arrived_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY failure.partition_no, failure.offset_no ORDER BY retry.arrived_at, retry.partition_no, retry.offset_no) = 1
