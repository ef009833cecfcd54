"""Reference SQL (DuckDB dialect) stating what the raw-zone and refine jobs
return; tests run it over the landed tables and compare."""

from pregao.plans.market_sql import _CURATED, _LATEST
from pregao.plans.portfolio_sql import _COUNTED, _RUNS

# Raw rows with the path decoded once and the ticker of segment 5.
_REFINED = """
decoded AS (
  SELECT *, url_decode(file_path) AS decoded_path, string_split(url_decode(file_path), '/') AS parts
  FROM raw_bars
),
tagged AS (
  SELECT *,
    CASE WHEN len(parts) < 6 OR len(parts) = 6
              OR regexp_replace(parts[6], '^codigo_acao=', '') LIKE '%=%' THEN 'UNKNOWN_TICKER'
         ELSE regexp_replace(parts[6], '^codigo_acao=', '') END AS ticker
  FROM decoded
),
refined AS (
  SELECT Datetime AS data_fechamento, Open AS preco_abertura, Close AS fechamento, High AS maxima,
    Low AS minima, Volume AS volume_dia, Close - Open AS variacao_diaria, ticker AS codigo_acao,
    CAST(year(Datetime) AS INT) AS ano, strftime(Datetime, '%m') AS mes, strftime(Datetime, '%d') AS dia,
    file_path, written_at
  FROM tagged
)
"""

REFINE_RAW_ZONE_SQL = f"""
WITH {_REFINED}
SELECT data_fechamento, preco_abertura, fechamento, maxima, minima, volume_dia, variacao_diaria,
  codigo_acao, ano, mes, dia
FROM refined
"""

RAW_PATH_LINEAGE_SQL = f"""
WITH {_REFINED}
SELECT DISTINCT file_path, decoded_path, parts[3] AS bucket,
  's3://' || parts[3] || '/refined/ibov_cleaned/' AS refined_root, ticker
FROM tagged
"""

BAR_SUMMARY_SQL = f"""
WITH {_REFINED}
SELECT data_fechamento, sum(volume_dia) AS volume_total_sumarizado, avg(preco_abertura) AS preco_medio_abertura
FROM refined GROUP BY data_fechamento
"""

BAR_SUMMARY_BY_TICKER_SQL = f"""
WITH {_REFINED}
SELECT codigo_acao, data_fechamento, sum(volume_dia) AS volume_total_sumarizado,
  avg(preco_abertura) AS preco_medio_abertura
FROM refined GROUP BY codigo_acao, data_fechamento
"""

REFINED_DUPLICATE_AUDIT_SQL = f"""
WITH {_REFINED}
SELECT codigo_acao, data_fechamento, count(*) AS rows, count(DISTINCT file_path) AS files,
  count(DISTINCT (data_fechamento, preco_abertura, fechamento, maxima, minima, volume_dia, variacao_diaria,
                  codigo_acao, ano, mes, dia)) = 1 AS identical
FROM refined GROUP BY codigo_acao, data_fechamento HAVING count(*) > 1
"""

RAW_FILE_INVENTORY_SQL = f"""
WITH {_REFINED},
per_bar AS (SELECT file_path, Datetime, count(*) AS n FROM raw_bars GROUP BY 1, 2),
repeats AS (SELECT file_path, sum(n - 1) AS repeated_bars FROM per_bar GROUP BY 1),
named AS (
  SELECT DISTINCT file_path,
    try_cast(regexp_extract(decoded_path, '(^|/)ano=([0-9]+)/', 2) || '-' ||
             lpad(regexp_extract(decoded_path, '(^|/)mes=([0-9]+)/', 2), 2, '0') || '-' ||
             lpad(regexp_extract(decoded_path, '(^|/)dia=([0-9]+)/', 2), 2, '0') AS DATE) AS path_date,
    regexp_extract(decoded_path, '(^|/)ano=([0-9]+)/', 2) <> ''
      AND regexp_extract(decoded_path, '(^|/)mes=([0-9]+)/', 2) <> ''
      AND regexp_extract(decoded_path, '(^|/)dia=([0-9]+)/', 2) <> '' AS has_date
  FROM decoded
),
files AS (
  SELECT file_path, count(*) AS rows, min(Datetime) AS first_bar, max(Datetime) AS last_bar,
    CAST(count(DISTINCT CAST(Datetime AS DATE)) AS INT) AS bar_days,
    bool_and(__index_level_0__ IS NOT NULL) AS has_index, max(written_at) AS written_at
  FROM raw_bars GROUP BY file_path
)
SELECT f.file_path, f.rows, f.first_bar, f.last_bar, f.bar_days, f.has_index, f.written_at, r.repeated_bars,
  coalesce(f.bar_days = 1 AND n.has_date AND CAST(f.first_bar AS DATE) = n.path_date, false) AS one_day
FROM files f JOIN repeats r USING (file_path) JOIN named n USING (file_path)
"""

TICKER_DAY_VWAP_SQL = f"""
WITH {_REFINED},
rows AS (
  SELECT DISTINCT data_fechamento, preco_abertura, fechamento, maxima, minima, volume_dia, variacao_diaria,
    codigo_acao, ano, mes, dia
  FROM refined WHERE codigo_acao <> 'UNKNOWN_TICKER'
),
agg AS (
  SELECT codigo_acao, ano, mes, dia,
    sum(volume_dia) FILTER (WHERE fechamento IS NOT NULL AND volume_dia IS NOT NULL) AS volume,
    sum(fechamento * volume_dia) FILTER (WHERE fechamento IS NOT NULL AND volume_dia IS NOT NULL) AS pv
  FROM rows GROUP BY 1, 2, 3, 4
)
SELECT codigo_acao, ano, mes, dia, CASE WHEN volume <> 0 THEN pv / volume END AS vwap, volume FROM agg
"""

CATALOG_REGISTER_SQL = f"""
WITH {_REFINED}
SELECT CAST(ano AS VARCHAR) AS ano, mes, dia, codigo_acao, count(*) AS rows
FROM refined GROUP BY 1, 2, 3, 4
"""

REFINE_AND_LOOKUP_SQL = f"""
WITH {_REFINED}
SELECT codigo_acao, data_fechamento, fechamento, variacao_diaria
FROM refined
WHERE codigo_acao = 'ELBL3' AND CAST(ano AS VARCHAR) = '2025' AND mes = '03' AND dia = '05'
ORDER BY data_fechamento, fechamento NULLS FIRST, variacao_diaria NULLS FIRST
LIMIT 10
"""

REFINED_RERUN_REPLACE_SQL = f"""
WITH {_REFINED},
early_rows AS (
  SELECT r.* FROM refined r WHERE r.file_path IN (SELECT file_path FROM raw_bars WHERE written_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')
),
late_rows AS (
  SELECT r.* FROM refined r WHERE r.file_path IN (SELECT file_path FROM raw_bars WHERE written_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00')
),
touched AS (SELECT DISTINCT ano, mes, dia, codigo_acao FROM late_rows)
SELECT data_fechamento, preco_abertura, fechamento, maxima, minima, volume_dia, variacao_diaria, codigo_acao, ano, mes, dia
FROM early_rows e WHERE NOT EXISTS (
  SELECT 1 FROM touched t WHERE t.ano = e.ano AND t.mes = e.mes AND t.dia = e.dia AND t.codigo_acao = e.codigo_acao)
UNION ALL
SELECT data_fechamento, preco_abertura, fechamento, maxima, minima, volume_dia, variacao_diaria, codigo_acao, ano, mes, dia
FROM late_rows
"""

OBJECT_EVENT_PATHS_SQL = """
WITH parsed AS (
  SELECT delivery_id, received_at, CAST(body AS JSON) -> 'Records' AS recs
  FROM object_events WHERE json_valid(body)
),
recs AS (
  SELECT delivery_id, received_at, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS i, recs
  FROM parsed WHERE json_type(recs) = 'ARRAY'
)
SELECT delivery_id, CAST(i AS INT) AS record_pos, received_at,
  's3://' || (recs -> CAST(i AS INT) -> 's3' -> 'bucket' ->> 'name') || '/' || (recs -> CAST(i AS INT) -> 's3' -> 'object' ->> 'key') AS path
FROM recs
"""

NOTIFICATION_LAG_SQL = f"""
WITH recs AS ({OBJECT_EVENT_PATHS_SQL.replace("SELECT delivery_id, CAST(i AS INT) AS record_pos, received_at,", "SELECT delivery_id, received_at, recs -> CAST(i AS INT) ->> 'eventTime' AS event_time,")}),
per_day AS (
  SELECT CAST(received_at AS DATE) AS received_date, count(*) AS records,
    avg((epoch_us(received_at) - epoch_us(strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ'))) / 1e6) AS avg_lag,
    max((epoch_us(received_at) - epoch_us(strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ'))) / 1e6) AS max_lag
  FROM recs GROUP BY 1
),
deliveries AS (
  SELECT CAST(received_at AS DATE) AS received_date,
    row_number() OVER (PARTITION BY body ORDER BY received_at, delivery_id) > 1 AS dup
  FROM object_events
),
dups AS (SELECT received_date, count(*) FILTER (WHERE dup) AS duplicate_deliveries FROM deliveries GROUP BY 1)
SELECT d.received_date, coalesce(p.records, 0) AS records, p.avg_lag, p.max_lag, d.duplicate_deliveries
FROM dups d LEFT JOIN per_day p USING (received_date)
"""

REFINED_DAILY_BARS_SQL = f"""
WITH {_REFINED}
SELECT codigo_acao, ano, mes, dia,
  arg_min_null(preco_abertura, (data_fechamento, preco_abertura IS NULL, -preco_abertura)) AS abertura,
  max(maxima) AS maxima, min(minima) AS minima,
  arg_max_null(fechamento, (data_fechamento, fechamento IS NOT NULL, fechamento)) AS fechamento,
  sum(volume_dia) AS volume, count(*) AS barras
FROM refined WHERE codigo_acao <> 'UNKNOWN_TICKER'
GROUP BY 1, 2, 3, 4
"""

PARTITION_LOOKUP_SQL = f"""
WITH {_REFINED}
SELECT codigo_acao, data_fechamento, fechamento, variacao_diaria
FROM refined
WHERE codigo_acao = 'ELBL3' AND CAST(ano AS VARCHAR) = '2025' AND mes = '03' AND dia = '05'
"""

CATALOG_SQL_SCAN_SQL = f"""
WITH {_REFINED}
SELECT data_fechamento, preco_abertura, fechamento, maxima, minima, volume_dia, variacao_diaria,
  CAST(ano AS VARCHAR) AS ano, mes, dia, codigo_acao
FROM refined
"""

BAR_SCAN_SQL = "SELECT * FROM bar_feed"

FEED_TO_REFINED_BACKFILL_SQL = f"""
WITH {_LATEST}
SELECT ex AS data_fechamento, Open AS preco_abertura, Close AS fechamento, High AS maxima, Low AS minima,
  Volume AS volume_dia, Close - Open AS variacao_diaria, left(symbol, length(symbol) - 3) AS codigo_acao,
  CAST(year(ex) AS INT) AS ano, strftime(ex, '%m') AS mes, strftime(ex, '%d') AS dia
FROM hourly
WHERE symbol LIKE '%.SA' AND trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
"""

NOTIFIED_FILE_REFINE_SQL = f"""
WITH {_REFINED},
notified AS (SELECT DISTINCT url_decode(path) AS decoded_path FROM ({OBJECT_EVENT_PATHS_SQL}))
SELECT r.data_fechamento, r.preco_abertura, r.fechamento, r.maxima, r.minima, r.volume_dia, r.variacao_diaria,
  r.codigo_acao, r.ano, r.mes, r.dia
FROM refined r WHERE url_decode(r.file_path) IN (SELECT decoded_path FROM notified)
"""

STREAM_RAW_ARRIVALS_SQL = """
WITH parsed AS (
  SELECT delivery_id, received_at, CAST(body AS JSON) -> 'Records' AS recs
  FROM object_events WHERE json_valid(body)
),
recs AS (
  SELECT received_at, recs -> CAST(i AS INT) AS rec
  FROM parsed, unnest(range(CAST(coalesce(json_array_length(recs), 0) AS BIGINT))) t(i)
  WHERE json_type(recs) = 'ARRAY'
),
keyed AS (
  SELECT received_at, rec -> 's3' -> 'bucket' ->> 'name' AS bucket,
    url_decode(replace(rec -> 's3' -> 'object' ->> 'key', '+', ' ')) AS key
  FROM recs WHERE starts_with(rec ->> 'eventName', 'ObjectCreated')
)
SELECT bucket, key, 's3://' || bucket || '/' || key AS path, min(received_at) AS first_received_at,
  count(*) AS notifications
FROM keyed WHERE starts_with(key, 'raw/ibov/') AND ends_with(key, '.parquet')
GROUP BY 1, 2
"""

RAW_FEED_RECONCILE_SQL = f"""
WITH {_REFINED}, {_LATEST},
raw AS (
  SELECT ticker, Datetime, count(*) AS raw_rows, count(DISTINCT (Open, High, Low, Close, Volume)) AS versions,
    min((Open, High, Low, Close, Volume)) AS r
  FROM tagged WHERE ticker <> 'UNKNOWN_TICKER' GROUP BY 1, 2
),
raw_days AS (SELECT DISTINCT ticker, CAST(Datetime AS DATE) AS d FROM raw),
fed AS (
  SELECT left(symbol, length(symbol) - 3) AS ticker, ex AS Datetime,
    arg_max((Open, High, Low, Close, Volume), Datetime) AS f
  FROM hourly WHERE symbol LIKE '%.SA'
  GROUP BY 1, 2
),
fed_days AS (
  SELECT f.* FROM fed f JOIN raw_days d ON d.ticker = f.ticker AND d.d = CAST(f.Datetime AS DATE)
),
both_sides AS (
  SELECT coalesce(r.ticker, f.ticker) AS ticker, coalesce(r.Datetime, f.Datetime) AS Datetime,
    r.raw_rows, r.versions, r.r, f.f
  FROM raw r FULL OUTER JOIN fed_days f ON r.ticker = f.ticker AND r.Datetime = f.Datetime
)
SELECT ticker, Datetime,
  CASE WHEN versions > 1 THEN 'raw_conflict'
       WHEN f IS NULL THEN 'raw_only'
       WHEN r IS NULL THEN 'feed_only'
       WHEN (r[1] IS NOT DISTINCT FROM f[1] OR abs(r[1] - f[1]) <= 1e-9 * greatest(abs(r[1]), abs(f[1])))
        AND (r[2] IS NOT DISTINCT FROM f[2] OR abs(r[2] - f[2]) <= 1e-9 * greatest(abs(r[2]), abs(f[2])))
        AND (r[3] IS NOT DISTINCT FROM f[3] OR abs(r[3] - f[3]) <= 1e-9 * greatest(abs(r[3]), abs(f[3])))
        AND (r[4] IS NOT DISTINCT FROM f[4] OR abs(r[4] - f[4]) <= 1e-9 * greatest(abs(r[4]), abs(f[4])))
        AND r[5] IS NOT DISTINCT FROM f[5] THEN 'match'
       ELSE 'mismatch' END AS status,
  coalesce(raw_rows, 0) AS raw_rows
FROM both_sides
"""

REFINED_ZONE_DEDUPE_SQL = f"""
WITH {_REFINED},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY codigo_acao, data_fechamento
    ORDER BY written_at DESC, volume_dia DESC NULLS LAST, fechamento DESC NULLS LAST, maxima DESC NULLS LAST,
      minima DESC NULLS LAST, preco_abertura DESC NULLS LAST) AS copy
  FROM refined
)
SELECT data_fechamento, preco_abertura, fechamento, maxima, minima, volume_dia, variacao_diaria, codigo_acao, ano, mes, dia
FROM ranked WHERE copy = 1 OR codigo_acao = 'UNKNOWN_TICKER'
"""

REFINED_ZONE_RESTATE_SQL = f"""
WITH {_REFINED}, {_LATEST},
current_bars AS (
  SELECT left(symbol, length(symbol) - 3) AS ticker, ex, Open, Close, High, Low, Volume,
    row_number() OVER (PARTITION BY symbol, ex ORDER BY Datetime DESC) AS n
  FROM hourly WHERE symbol LIKE '%.SA'
)
SELECT data_fechamento, CASE WHEN found THEN Open ELSE preco_abertura END AS preco_abertura,
  CASE WHEN found THEN Close ELSE fechamento END AS fechamento, CASE WHEN found THEN High ELSE maxima END AS maxima,
  CASE WHEN found THEN Low ELSE minima END AS minima, CASE WHEN found THEN Volume ELSE volume_dia END AS volume_dia,
  CASE WHEN found THEN Close - Open ELSE variacao_diaria END AS variacao_diaria, codigo_acao, ano, mes, dia
FROM (
  SELECT r.*, c.ticker IS NOT NULL AS found, c.Open, c.Close, c.High, c.Low, c.Volume
  FROM refined r LEFT JOIN current_bars c
    ON c.ticker = r.codigo_acao AND c.ex = r.data_fechamento AND c.n = 1 AND r.codigo_acao <> 'UNKNOWN_TICKER'
)
"""

INGEST_AND_REFINE_SQL = f"""
WITH {_RUNS},
landed AS (
  SELECT s.codigo_acao, date_trunc('millisecond', timezone('America/Sao_Paulo', b.Datetime)) AS bar_time, b.*
  FROM saved s JOIN bar_feed b
    ON b.symbol = s.codigo_acao || '.SA' AND b."interval" = '1h'
    AND CAST(date_trunc('millisecond', timezone('America/Sao_Paulo', b.Datetime)) AS DATE) = s.run_date
)
SELECT bar_time AS data_fechamento, Open, Close, High, Low, Volume, Close - Open AS variacao_diaria, codigo_acao,
  CAST(year(bar_time) AS INT) AS ano, strftime(bar_time, '%m') AS mes, strftime(bar_time, '%d') AS dia
FROM landed
"""

RAW_ZONE_CONSOLIDATION_SQL = f"""
WITH {_REFINED},
files AS (
  SELECT file_path, max(written_at) AS last_written, any_value(ticker) AS folder, any_value(decoded_path) AS path,
    regexp_extract(any_value(decoded_path), '[^/]*$') AS name
  FROM tagged GROUP BY file_path
),
named AS (
  SELECT file_path, last_written,
    CASE WHEN folder <> 'UNKNOWN_TICKER' THEN folder
         ELSE nullif(regexp_extract(name, '^([A-Z]{{4}}[0-9]{{1,2}})(-[0-9]{{8}})?\\.parquet$', 1), '') END AS ticker,
    coalesce(
      CAST(try_strptime(regexp_extract(path, '/ano=([0-9]+)/', 1) || '-' || regexp_extract(path, '/mes=([0-9]+)/', 1) || '-'
        || regexp_extract(path, '/dia=([0-9]+)/', 1), '%Y-%m-%d') AS DATE),
      CAST(try_strptime(regexp_extract(name, '-([0-9]{{8}})\\.parquet$', 1), '%Y%m%d') AS DATE)) AS day
  FROM files
),
kept AS (
  SELECT * FROM named WHERE ticker IS NOT NULL AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY last_written DESC, file_path) = 1
)
SELECT k.ticker AS codigo_acao, k.day AS run_date, r.Datetime, r.Close, r.High, r.Low, r.Open, r.Volume
FROM raw_bars r JOIN kept k USING (file_path)
"""

CONSTITUENT_GAP_FILL_SQL = f"""
WITH {_REFINED}, {_CURATED}, {_COUNTED},
spans AS (
  SELECT index_code, data, lead(data) OVER (PARTITION BY index_code ORDER BY data) AS next_data
  FROM (SELECT DISTINCT index_code, data FROM weights)
)
SELECT bar_time AS data_fechamento, Open, Close, High, Low, Volume, Close - Open AS variacao_diaria,
  left(symbol, length(symbol) - 3) AS codigo_acao, CAST(year(bar_time) AS INT) AS ano,
  strftime(bar_time, '%m') AS mes, strftime(bar_time, '%d') AS dia
FROM curated c
WHERE "interval" = '1h'
  AND EXISTS (SELECT 1 FROM weights w JOIN spans s USING (index_code, data)
    WHERE w.cod || '.SA' = c.symbol AND s.data <= CAST(c.bar_time AS DATE) AND (s.next_data IS NULL OR s.next_data > CAST(c.bar_time AS DATE)))
  AND NOT EXISTS (SELECT 1 FROM refined r
    WHERE r.codigo_acao || '.SA' = c.symbol AND date_trunc('hour', r.data_fechamento) = c.bar_time)
"""
