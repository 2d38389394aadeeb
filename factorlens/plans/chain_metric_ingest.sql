WITH chain AS (
    SELECT chain, dt,
           max(CASE WHEN metric = 'tx_count' THEN value END) AS alt_txns,
           max(CASE WHEN metric = 'price_usd' THEN value END) AS alt_price
    FROM (SELECT chain, metric, value, CAST(to_timestamp(unix_ts) AT TIME ZONE 'UTC' AS DATE) AS dt FROM chain_metrics)
    GROUP BY chain, dt
    HAVING count(CASE WHEN metric = 'tx_count' THEN 1 END) > 0
       AND count(CASE WHEN metric = 'price_usd' THEN 1 END) > 0
)
SELECT * FROM chain
