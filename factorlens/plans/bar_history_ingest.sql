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
)
SELECT * FROM bars
