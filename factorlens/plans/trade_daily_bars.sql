WITH firsts AS (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY recv_ts) AS rn,
           count(*) OVER (PARTITION BY trade_id) AS deliveries
    FROM trades
), clean AS (
    SELECT *, CAST(trade_ts AT TIME ZONE 'UTC' AS DATE) AS dt FROM firsts
    WHERE rn = 1 AND price > 0 AND amount > 0
)
SELECT market_id, dt,
       arg_min(price, (trade_ts, trade_id)) AS open,
       max(price) AS high,
       min(price) AS low,
       arg_max(price, (trade_ts, trade_id)) AS close,
       sum(amount) AS base_volume,
       sum(price * amount) AS quote_volume,
       sum(price * amount) / sum(amount) AS vwap,
       count(*) AS trades,
       CAST(isodow(dt) - 1 AS INTEGER) AS weekday
FROM clean GROUP BY market_id, dt
