WITH RECURSIVE amounts AS MATERIALIZED (
    SELECT mcc, amount_usd FROM v_txns WHERE accepted AND mcc <> ''
), kept(mcc, removals, n, mean, deviation, low, high) AS (
    SELECT mcc, 0, count(*), avg(amount_usd), stddev_samp(amount_usd), min(amount_usd), max(amount_usd)
    FROM amounts GROUP BY mcc
    UNION ALL
    SELECT mcc, removals + 1, count(*), avg(amount_usd), stddev_samp(amount_usd), min(amount_usd), max(amount_usd)
    FROM kept JOIN amounts USING (mcc)
    WHERE low < high AND greatest(high - mean, mean - low) > 3 * deviation
        AND amount_usd BETWEEN low AND high AND abs(amount_usd - mean) <= 3 * deviation
    GROUP BY mcc, removals
)
SELECT mcc, max(n) OVER (PARTITION BY mcc) AS txn_count, removals AS rounds, n AS kept_count, mean AS mean_usd,
    deviation AS stddev_usd, low AS low_usd, high AS high_usd
FROM kept QUALIFY removals = max(removals) OVER (PARTITION BY mcc)
