WITH per_market AS (
    SELECT market_id, count(*) AS messages, count(DISTINCT trade_id) AS trades FROM trades GROUP BY market_id
), distinct_rows AS (
    SELECT market_id, count(*) AS n_distinct
    FROM (SELECT DISTINCT * FROM trades) GROUP BY market_id
), firsts AS (
    SELECT market_id, trade_id, epoch_us(recv_ts) - epoch_us(trade_ts) AS delay_us
    FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY recv_ts) AS rn FROM trades)
    WHERE rn = 1
), late AS (
    SELECT market_id, count(CASE WHEN delay_us > 600000000 THEN 1 END) AS late,
           max(CASE WHEN delay_us > 600000000 THEN floor(delay_us / 1000000) END)::BIGINT AS max_delay_s
    FROM firsts GROUP BY market_id
)
SELECT p.market_id, p.messages, p.trades, p.messages - d.n_distinct AS exact_copies,
       d.n_distinct - p.trades AS redeliveries, l.late, l.max_delay_s
FROM per_market p JOIN distinct_rows d USING (market_id) JOIN late l USING (market_id)
