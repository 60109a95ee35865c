WITH merchants AS (
    SELECT merchant_name, count(*) AS txn_count, sum(vnd) AS total_vnd FROM v_payments WHERE merchant_name <> '' GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS merchant_rank, total_vnd / nullif(sum(total_vnd) OVER (), 0) AS value_share,
    sum(total_vnd) OVER ranking / nullif(sum(total_vnd) OVER (), 0) AS cumulative_share
FROM merchants
WINDOW ranking AS (ORDER BY total_vnd DESC, merchant_name)
