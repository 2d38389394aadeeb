WITH firsts AS (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY recv_ts) AS rn,
           count(*) OVER (PARTITION BY trade_id) AS deliveries
    FROM trades
)
SELECT trade_id, market_id, trade_ts, price, amount,
       CASE WHEN lower(trim(side)) IN ('buy', 'b') THEN 'buy'
            WHEN lower(trim(side)) IN ('sell', 's') THEN 'sell' END AS side,
       recv_ts,
       coalesce(price > 0 AND amount > 0, false) AS valid,
       deliveries
FROM firsts WHERE rn = 1
