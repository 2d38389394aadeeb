WITH files AS (
    SELECT market_id, 'history/' || dataset_code || '.csv' AS file_name
    FROM markets
), raw AS (
    SELECT l.file_name, l.line_no, l.line, m.market_id,
           CASE WHEN right(l.line, 1) = chr(13) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS txt
    FROM bar_lines l
    LEFT JOIN files m ON m.file_name = l.file_name
), marked AS (
    SELECT *, coalesce(lower(f[1]) = 'date', false) AS is_header,
           sum(CASE WHEN lower(f[1]) = 'date' THEN 1 ELSE 0 END)
               OVER (PARTITION BY file_name ORDER BY line_no) AS download
    FROM (SELECT *, string_split(txt, ',') AS f FROM raw)
), checked AS (
    SELECT *,
           CASE
               WHEN market_id IS NULL THEN 'unknown_file'
               WHEN is_header THEN NULL
               WHEN len(f) <> 8 THEN 'field_count'
               WHEN NOT regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    OR try_strptime(f[1], '%Y-%m-%d') IS NULL THEN 'bad_date'
               WHEN NOT (regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(f[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(f[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(f[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'bad_number'
           END AS reason
    FROM marked
), valid AS (
    SELECT market_id, line_no, download,
           CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) AS dt,
           TRY_CAST(f[2] AS DOUBLE) AS open, TRY_CAST(f[3] AS DOUBLE) AS high,
           TRY_CAST(f[4] AS DOUBLE) AS low, TRY_CAST(f[5] AS DOUBLE) AS close,
           TRY_CAST(f[6] AS DOUBLE) AS base_volume, TRY_CAST(f[7] AS DOUBLE) AS quote_volume,
           TRY_CAST(f[8] AS DOUBLE) AS vwap
    FROM checked
    WHERE reason IS NULL AND NOT is_header
), bars AS (
    SELECT market_id, dt, open, high, low, close, base_volume, quote_volume,
           CASE WHEN vwap = 1.7976931348623157e308 THEN NULL ELSE vwap END AS vwap,
           CAST(isodow(dt) - 1 AS INTEGER) AS weekday
    FROM (SELECT *, row_number() OVER (PARTITION BY market_id, dt ORDER BY download DESC, line_no) AS rn FROM valid)
    WHERE rn = 1
), interest AS (
    SELECT asset_id, week_start, value AS interest, pulled_at
    FROM (
        SELECT a.asset_id, s.week_start, s.pulled_at,
               CASE WHEN regexp_full_match(s.score, '[0-9]+') THEN CAST(s.score AS DOUBLE) END AS value,
               row_number() OVER (
                   PARTITION BY a.asset_id, s.week_start
                   ORDER BY s.pulled_at DESC,
                            CASE WHEN regexp_full_match(s.score, '[0-9]+') THEN CAST(s.score AS DOUBLE) END DESC NULLS LAST
               ) AS rn
        FROM search_interest s
        JOIN assets a
          ON lower(regexp_replace(a.search_term, '^\s+|\s+$', '', 'g'))
           = lower(regexp_replace(s.term, '^\s+|\s+$', '', 'g'))
    )
    WHERE rn = 1
), chain AS (
    SELECT chain, dt,
           max(CASE WHEN metric = 'tx_count' THEN value END) AS alt_txns,
           max(CASE WHEN metric = 'price_usd' THEN value END) AS alt_price
    FROM (SELECT chain, metric, value, CAST(to_timestamp(unix_ts) AT TIME ZONE 'UTC' AS DATE) AS dt FROM chain_metrics)
    GROUP BY chain, dt
    HAVING count(CASE WHEN metric = 'tx_count' THEN 1 END) > 0
       AND count(CASE WHEN metric = 'price_usd' THEN 1 END) > 0
), panel AS (
    SELECT b.*, i.interest, c.alt_txns, c.alt_price
    FROM bars b
    LEFT JOIN markets m ON m.market_id = b.market_id
    LEFT JOIN interest i ON i.asset_id = m.base_asset_id AND i.week_start = b.dt
    LEFT JOIN chain c ON c.chain = 'kovadin-main' AND c.dt = b.dt
), means AS (
    SELECT market_id,
           avg(CASE WHEN isnan(interest) THEN NULL ELSE interest END) AS m_interest,
           avg(CASE WHEN isnan(alt_txns) THEN NULL ELSE alt_txns END) AS m_alt_txns,
           avg(CASE WHEN isnan(alt_price) THEN NULL ELSE alt_price END) AS m_alt_price
    FROM panel GROUP BY market_id
), filled AS (
    SELECT p.market_id, p.dt, p.open, p.high, p.low, p.close, p.base_volume, p.quote_volume, p.vwap, p.weekday,
           coalesce(CASE WHEN isnan(p.interest) THEN NULL ELSE p.interest END, m.m_interest) AS interest,
           coalesce(CASE WHEN isnan(p.alt_txns) THEN NULL ELSE p.alt_txns END, m.m_alt_txns) AS alt_txns,
           coalesce(CASE WHEN isnan(p.alt_price) THEN NULL ELSE p.alt_price END, m.m_alt_price) AS alt_price
    FROM panel p JOIN means m ON m.market_id = p.market_id
), split AS (
    SELECT market_id, dt,
           (('0x' || substr(md5('42|' || CAST(market_id AS VARCHAR) || '|' || strftime(dt, '%Y-%m-%d')), 1, 8))::BIGINT % 100) < 80 AS is_train
    FROM filled
    WHERE close IS NOT NULL AND base_volume IS NOT NULL AND quote_volume IS NOT NULL AND vwap IS NOT NULL AND weekday IS NOT NULL
      AND NOT isnan(close) AND NOT isnan(base_volume) AND NOT isnan(quote_volume) AND NOT isnan(vwap)
), scored AS (
    SELECT f.market_id, 'open' AS model, f.close AS label, f.open AS prediction
    FROM filled f JOIN split s ON s.market_id = f.market_id AND s.dt = f.dt WHERE NOT s.is_train
    UNION ALL
    SELECT f.market_id, 'vwap', f.close, f.vwap
    FROM filled f JOIN split s ON s.market_id = f.market_id AND s.dt = f.dt WHERE NOT s.is_train
), m AS (
    SELECT market_id, model, count(*) AS n,
           count(CASE WHEN prediction = 0 THEN 1 END) AS n_zero_prediction,
           avg(CASE WHEN prediction <> 0 THEN 100.0 * label / prediction END) AS closeness,
           avg((label - prediction) * (label - prediction)) AS mse,
           sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
           avg(abs(label - prediction)) AS mae,
           CASE WHEN var_pop(label) <> 0 THEN 1 - avg((label - prediction) * (label - prediction)) / var_pop(label) END AS r2,
           CASE WHEN var_pop(prediction) <> 0 THEN 1 - avg((label - prediction) * (label - prediction)) / var_pop(prediction) END AS r2_swapped
    FROM scored GROUP BY market_id, model
)
SELECT *, CAST(rank() OVER (PARTITION BY market_id ORDER BY rmse) AS INTEGER) AS rank FROM m
