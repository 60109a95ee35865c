WITH days AS (
    SELECT merchant_name, txn_date, count(*) AS txn_count, count(*) FILTER (errors <> '') AS failed_count
    FROM v_txns WHERE merchant_name <> '' AND txn_date IS NOT NULL AND errors IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT own.*, sum(earlier.txn_count)::BIGINT AS baseline_count, sum(earlier.failed_count)::BIGINT AS baseline_failed
    FROM days AS own JOIN days AS earlier USING (merchant_name)
    WHERE own.failed_count >= 3 AND own.txn_date - earlier.txn_date BETWEEN 1 AND 28 GROUP BY ALL
)
FROM compared WHERE baseline_count >= 5 AND failed_count * baseline_count > 3 * baseline_failed * txn_count
