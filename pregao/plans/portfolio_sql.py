"""Reference SQL (DuckDB dialect) stating what the portfolio and ingest jobs
return; tests run it over the landed tables and compare."""

from pregao.plans.market_sql import _CURATED, _LATEST

# Usable attempts (HTTP 200, a JSON object holding a page object) and the
# counted attempt of every page, with its parsed fields and constituents.
_COUNTED = """
usable AS (
  SELECT * FROM portfolio_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON) -> 'page') = 'OBJECT'
),
counted AS (
  SELECT fetch_id, snapshot_id, run_id, index_code, page_number, page_size, fetched_at,
    TRY_CAST(json_extract(body, '$.page.totalPages') AS INT) AS total_pages,
    TRY_CAST(json_extract(body, '$.page.totalRecords') AS INT) AS total_records,
    CAST(body AS JSON) -> 'header' ->> 'date' AS header_date,
    CAST(body AS JSON) -> 'results' AS results
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, page_number ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM usable)
  WHERE rn = 1
),
elements AS (
  SELECT c.snapshot_id, c.index_code, c.page_number, CAST(i AS INT) AS pos,
    c.results -> CAST(i AS INT) ->> 'cod' AS cod, c.results -> CAST(i AS INT) ->> 'asset' AS asset,
    c.results -> CAST(i AS INT) ->> 'type' AS type, c.results -> CAST(i AS INT) ->> 'part' AS part,
    c.results -> CAST(i AS INT) ->> 'theoricalQty' AS theoricalQty
  FROM counted c, unnest(range(CAST(coalesce(json_array_length(c.results), 0) AS BIGINT))) t(i)
  WHERE json_type(c.results) = 'ARRAY'
),
page_one AS (SELECT * FROM counted WHERE page_number = 1),
parsed_dates AS (
  SELECT snapshot_id, header_date,
    CASE WHEN regexp_full_match(header_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
      CAST(try_strptime(printf('%04d-%02d-%02d',
        CASE WHEN CAST(split_part(header_date, '/', 3) AS INT) >= 69 THEN 1900 ELSE 2000 END
          + CAST(split_part(header_date, '/', 3) AS INT),
        CAST(split_part(header_date, '/', 2) AS INT), CAST(split_part(header_date, '/', 1) AS INT)), '%Y-%m-%d') AS DATE)
    END AS data
  FROM page_one
),
full_snapshots AS (
  SELECT snapshot_id FROM portfolio_pages GROUP BY snapshot_id HAVING count(run_id) = 0
),
complete AS (
  SELECT p.snapshot_id
  FROM page_one p
  WHERE NOT EXISTS (
    SELECT 1 FROM range(1, greatest(coalesce(p.total_pages, 1), 1) + 1) r(n)
    WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.snapshot_id = p.snapshot_id AND c.page_number = r.n))
),
snapshot AS (
  SELECT e.snapshot_id, e.index_code, e.page_number, e.pos, e.cod, e.asset, e.type, e.part, e.theoricalQty, d.data
  FROM elements e
  JOIN full_snapshots USING (snapshot_id)
  JOIN complete USING (snapshot_id)
  JOIN parsed_dates d USING (snapshot_id)
  JOIN page_one p1 ON p1.snapshot_id = e.snapshot_id
  WHERE d.data IS NOT NULL AND e.page_number <= greatest(coalesce(p1.total_pages, 1), 1)
),
weights AS (
  SELECT s.index_code, s.data, s.cod,
    CASE WHEN regexp_full_match(trim(s.part), '[+-]?[0-9]{1,3}(\\.[0-9]{3})*(,[0-9]+)?|[+-]?[0-9]+(,[0-9]+)?')
      THEN TRY_CAST(replace(replace(trim(s.part), '.', ''), ',', '.') AS DOUBLE) END AS weight,
    CASE WHEN regexp_full_match(trim(s.theoricalQty), '[+-]?[0-9]{1,3}(\\.[0-9]{3})*|[+-]?[0-9]+')
      THEN TRY_CAST(replace(trim(s.theoricalQty), '.', '') AS BIGINT) END AS qty,
    s.snapshot_id
  FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.index_code, s.data, s.cod ORDER BY s.page_number, s.pos) AS rn
    FROM snapshot s
    WHERE s.snapshot_id = (
      SELECT s2.snapshot_id FROM snapshot s2 JOIN page_one p ON p.snapshot_id = s2.snapshot_id
      WHERE s2.index_code = s.index_code AND s2.data = s.data
      ORDER BY p.fetched_at DESC, s2.snapshot_id DESC LIMIT 1)
  ) s
  WHERE rn = 1
)
"""

PORTFOLIO_PAGES_UNION_SQL = f"WITH {_COUNTED} SELECT * FROM elements"

SNAPSHOT_DATE_PARSE_SQL = f"""
WITH {_COUNTED}
SELECT snapshot_id, header_date, data, data IS NOT NULL AS valid FROM parsed_dates
"""

SNAPSHOT_DATE_CONFLICTS_SQL = f"""
WITH {_COUNTED}
SELECT c.snapshot_id, c.page_number, p.header_date AS page1_date, c.header_date AS page_date
FROM counted c JOIN page_one p USING (snapshot_id)
WHERE c.page_number > 1 AND p.header_date IS DISTINCT FROM c.header_date
"""

PORTFOLIO_SNAPSHOT_SQL = f"WITH {_COUNTED} SELECT * FROM snapshot"

INDEX_WEIGHT_HISTORY_SQL = f"WITH {_COUNTED} SELECT * FROM weights"

PORTFOLIO_JSON_SCAN_SQL = """
WITH scanned AS (
  SELECT fetch_id, snapshot_id, page_number,
    coalesce(json_valid(body) AND json_type(CAST(body AS JSON) -> 'page') = 'OBJECT', false) AS valid, body
  FROM portfolio_pages WHERE http_status = 200
)
SELECT fetch_id, snapshot_id, page_number, valid,
  CASE WHEN valid THEN TRY_CAST(json_extract(body, '$.page.totalPages') AS INT) END AS total_pages,
  CASE WHEN valid THEN TRY_CAST(json_extract(body, '$.page.totalRecords') AS INT) END AS total_records,
  CASE WHEN valid THEN CAST(body AS JSON) -> 'header' ->> 'date' END AS header_date
FROM scanned
"""

PAGE_FETCH_OUTCOME_SQL = """
WITH attempts AS (
  SELECT snapshot_id, page_number, fetch_id, http_status,
    coalesce(http_status = 200 AND json_valid(body), false) AS ok,
    row_number() OVER (PARTITION BY snapshot_id, page_number ORDER BY fetched_at, fetch_id) AS n
  FROM portfolio_pages
),
counted AS (SELECT * FROM attempts WHERE n <= 5),
decided AS (
  SELECT snapshot_id, page_number, min(n) FILTER (WHERE ok) AS first_ok, max(n) AS last_n FROM counted GROUP BY 1, 2
)
SELECT d.snapshot_id, d.page_number, d.first_ok IS NOT NULL AS succeeded,
  CAST(coalesce(d.first_ok, d.last_n) AS INT) AS attempts, c.http_status AS final_status,
  CASE WHEN d.first_ok IS NOT NULL THEN c.fetch_id END AS success_fetch_id
FROM decided d JOIN counted c ON c.snapshot_id = d.snapshot_id AND c.page_number = d.page_number
  AND c.n = coalesce(d.first_ok, d.last_n)
"""

# Page 1 of every ingest run and its selected tickers.
_RUNS = """
runs AS (
  SELECT *, coalesce(run_date_override, CAST(timezone('America/Manaus', fired_at) AS DATE)) AS run_date
  FROM ingest_runs
),
sentinel AS (
  SELECT DISTINCT CAST(timezone('America/Sao_Paulo', Datetime) AS DATE) AS trade_date
  FROM bar_feed WHERE symbol = 'QXPR4.SA' AND "interval" = '1d'
),
gated AS (
  SELECT r.*, r.run_date IN (SELECT trade_date FROM sentinel) AS gate_open FROM runs r
),
run_page_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM portfolio_pages
    WHERE run_id IS NOT NULL AND page_number = 1 AND http_status = 200 AND json_valid(body))
  WHERE rn = 1
),
universe AS (
  SELECT p.run_id, CAST(i AS INT) AS ordinal, CAST(p.body AS JSON) -> 'results' -> CAST(i AS INT) ->> 'cod' AS cod
  FROM run_page_one p,
    unnest(range(CAST(coalesce(json_array_length(CAST(p.body AS JSON) -> 'results'), 0) AS BIGINT))) t(i)
),
selected AS (
  SELECT u.run_id, u.ordinal, u.cod, u.cod || '.SA' AS symbol
  FROM universe u JOIN ingest_runs r USING (run_id)
  WHERE r.ticker_limit IS NULL OR u.ordinal < r.ticker_limit
),
hourly_days AS (
  SELECT DISTINCT symbol, CAST(date_trunc('millisecond', timezone('America/Sao_Paulo', Datetime)) AS DATE) AS trade_date
  FROM bar_feed WHERE "interval" = '1h'
),
entries AS (
  SELECT s.*, g.run_date, g.gate_open,
    EXISTS (SELECT 1 FROM hourly_days h WHERE h.symbol = s.symbol AND h.trade_date = g.run_date) AS has_bars
  FROM selected s JOIN gated g USING (run_id)
),
saved AS (SELECT DISTINCT cod AS codigo_acao, run_date FROM entries WHERE gate_open AND has_bars)
"""

RUN_BUSINESS_DATES_SQL = """
SELECT run_id, CAST(timezone('America/Manaus', fired_at) AS DATE) AS business_date,
  coalesce(run_date_override, CAST(timezone('America/Manaus', fired_at) AS DATE)) AS run_date,
  strftime(coalesce(run_date_override, CAST(timezone('America/Manaus', fired_at) AS DATE)), '%Y-%m-%d') AS day_start,
  strftime(coalesce(run_date_override, CAST(timezone('America/Manaus', fired_at) AS DATE)) + INTERVAL 1 DAY, '%Y-%m-%d') AS day_end,
  isodow(coalesce(run_date_override, CAST(timezone('America/Manaus', fired_at) AS DATE))) <= 5 AS weekday
FROM ingest_runs
"""

MARKET_CLOSE_GATE_SQL = f"""
WITH {_RUNS}
SELECT run_date, bool_or(gate_open) AS gate_open, count(*) AS runs FROM gated GROUP BY run_date
"""

MARKET_CLOSE_GATE_ASOF_SQL = """
WITH runs AS (
  SELECT run_id, fired_at, coalesce(run_date_override, CAST(timezone('America/Manaus', fired_at) AS DATE)) AS run_date
  FROM ingest_runs
),
fetches AS (
  SELECT fetched_at, CAST(timezone('America/Sao_Paulo', Datetime) AS DATE) AS trade_date
  FROM bar_feed WHERE symbol = 'QXPR4.SA' AND "interval" = '1d'
)
SELECT r.run_id, r.run_date, max(f.trade_date) AS latest_sentinel_date,
  coalesce(max(f.trade_date) = r.run_date, false) AS gate_open
FROM runs r LEFT JOIN fetches f ON f.fetched_at <= r.fired_at
GROUP BY r.run_id, r.run_date
"""

RUN_UNIVERSE_SQL = f"WITH {_RUNS} SELECT run_id, ordinal, cod, symbol FROM selected"

TICKERS_WITHOUT_BARS_SQL = f"""
WITH {_RUNS}
SELECT run_id, ordinal, run_date, cod FROM entries WHERE gate_open AND NOT has_bars
"""

INGEST_REPORT_SQL = f"""
WITH {_RUNS},
counts AS (
  SELECT run_id, count(*) AS requested, count(*) FILTER (WHERE gate_open AND has_bars) AS saved,
    count(*) FILTER (WHERE gate_open AND NOT has_bars) AS skipped
  FROM entries GROUP BY run_id
)
SELECT g.run_id, g.run_date, g.gate_open, g.run_id IN (SELECT run_id FROM run_page_one) AS has_page1,
  CAST(coalesce(c.requested, 0) AS INT) AS requested, CAST(coalesce(c.saved, 0) AS INT) AS saved,
  CAST(coalesce(c.skipped, 0) AS INT) AS skipped
FROM gated g LEFT JOIN counts c USING (run_id)
"""

RAW_PATH_MANIFEST_SQL = f"""
WITH {_RUNS}
SELECT codigo_acao, run_date,
  's3://mktlake-demo-4821/raw/ibov/' || codigo_acao || strftime(run_date, '/ano=%Y/mes=%m/dia=%d/data.parquet') AS path,
  's3://mktlake-demo-4821/raw/ibov/codigo_acao=' || codigo_acao || strftime(run_date, '/ano=%Y/mes=%m/dia=%d/data.parquet') AS keyed_path
FROM saved
"""

DAILY_INGEST_SQL = f"""
WITH {_RUNS}
SELECT s.codigo_acao, s.run_date, date_trunc('millisecond', timezone('America/Sao_Paulo', b.Datetime)) AS Datetime,
  b.Close, b.High, b.Low, b.Open, b.Volume
FROM saved s JOIN bar_feed b
  ON b.symbol = s.codigo_acao || '.SA' AND b."interval" = '1h'
  AND CAST(date_trunc('millisecond', timezone('America/Sao_Paulo', b.Datetime)) AS DATE) = s.run_date
"""

MISSING_INGEST_DAYS_SQL = """
WITH open_dates AS (
  SELECT DISTINCT CAST(timezone('America/Sao_Paulo', Datetime) AS DATE) AS trade_date
  FROM bar_feed WHERE symbol = 'QXPR4.SA' AND "interval" = '1d'
),
covered AS (
  SELECT DISTINCT index_code, coalesce(run_date_override, CAST(timezone('America/Manaus', fired_at) AS DATE)) AS trade_date
  FROM ingest_runs
)
SELECT m.index_code, d.trade_date FROM market_indexes m, open_dates d
WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.index_code = m.index_code AND c.trade_date = d.trade_date)
"""

GATE_DISAGREEMENTS_SQL = f"""
WITH {_RUNS},
fetches AS (
  SELECT fetched_at, CAST(timezone('America/Sao_Paulo', Datetime) AS DATE) AS trade_date
  FROM bar_feed WHERE symbol = 'QXPR4.SA' AND "interval" = '1d'
),
as_of AS (
  SELECT r.run_id, r.run_date, max(f.trade_date) AS latest_sentinel_date,
    coalesce(max(f.trade_date) = r.run_date, false) AS gate_as_of
  FROM runs r LEFT JOIN fetches f ON f.fetched_at <= r.fired_at
  GROUP BY r.run_id, r.run_date
)
SELECT a.run_id, a.run_date, a.latest_sentinel_date, g.gate_open AS gate_by_date, a.gate_as_of
FROM as_of a JOIN gated g USING (run_id)
WHERE g.gate_open <> a.gate_as_of
"""

PORTFOLIO_PROJECT_SQL = f"WITH {_COUNTED} SELECT cod, asset, type, part, theoricalQty FROM elements"

UNIVERSE_TICKERS_SQL = f"WITH {_RUNS} SELECT run_id, ordinal, cod FROM universe"

PORTFOLIO_PAGE_REQUESTS_SQL = f"""
WITH {_COUNTED}
SELECT p.snapshot_id, CAST(n AS INT) AS page_number, p.index_code, p.page_size,
  to_base64(encode(printf('{{"language": "%s", "pageNumber": %d, "pageSize": %d, "index": "%s", "segment": "%s"}}',
    m.language, n, p.page_size, p.index_code, m.segment))) AS encoded
FROM page_one p JOIN market_indexes m USING (index_code),
  range(1, greatest(coalesce(p.total_pages, 1), 1) + 1) r(n)
"""

SNAPSHOT_COMPLETENESS_SQL = f"""
WITH {_COUNTED},
snapshots AS (SELECT snapshot_id, min(index_code) AS index_code FROM portfolio_pages GROUP BY 1),
firsts AS (
  SELECT snapshot_id, total_pages, total_records, greatest(coalesce(total_pages, 1), 1) AS expected_pages FROM page_one
),
landed AS (
  SELECT c.snapshot_id, count(*) AS usable_pages, sum(coalesce(json_array_length(c.results), 0)) AS rows,
    list(c.page_number) AS pages
  FROM counted c JOIN firsts f USING (snapshot_id)
  WHERE c.page_number BETWEEN 1 AND f.expected_pages GROUP BY 1
)
SELECT s.snapshot_id, s.index_code, f.total_pages, f.total_records, f.expected_pages,
  CAST(coalesce(l.usable_pages, 0) AS INT) AS usable_pages,
  CASE WHEN f.expected_pages IS NULL THEN CAST([] AS INT[])
       ELSE list_filter(range(1, f.expected_pages + 1), lambda n: NOT list_contains(coalesce(l.pages, []), n))
  END AS missing_pages,
  CAST(coalesce(l.rows, 0) AS BIGINT) AS rows,
  f.expected_pages IS NOT NULL AND coalesce(l.usable_pages, 0) = f.expected_pages AS complete,
  coalesce(f.expected_pages IS NOT NULL AND coalesce(l.usable_pages, 0) = f.expected_pages
           AND coalesce(l.rows, 0) = f.total_records, false) AS count_matches
FROM snapshots s LEFT JOIN firsts f USING (snapshot_id) LEFT JOIN landed l USING (snapshot_id)
"""

_MEMBERS = """
members AS (SELECT index_code, data, cod FROM weights),
index_dates AS (
  SELECT DISTINCT index_code, data FROM members
),
ordered AS (
  SELECT index_code, data,
    lag(data) OVER (PARTITION BY index_code ORDER BY data) AS prev_data,
    row_number() OVER (PARTITION BY index_code ORDER BY data) AS date_no,
    max(data) OVER (PARTITION BY index_code) AS last_data
  FROM index_dates
)
"""

PORTFOLIO_CHANGES_SQL = f"""
WITH {_COUNTED}, {_MEMBERS}
SELECT o.index_code, o.data, o.prev_data,
  coalesce((SELECT list_sort(list(m.cod)) FROM members m WHERE m.index_code = o.index_code AND m.data = o.data
     AND m.cod NOT IN (SELECT p.cod FROM members p WHERE p.index_code = o.index_code AND p.data = o.prev_data)),
     CAST([] AS VARCHAR[])) AS added,
  coalesce((SELECT list_sort(list(p.cod)) FROM members p WHERE p.index_code = o.index_code AND p.data = o.prev_data
     AND p.cod NOT IN (SELECT m.cod FROM members m WHERE m.index_code = o.index_code AND m.data = o.data)),
     CAST([] AS VARCHAR[])) AS removed
FROM ordered o WHERE o.prev_data IS NOT NULL
"""

CONSTITUENT_MEMBERSHIP_SPELLS_SQL = f"""
WITH {_COUNTED}, {_MEMBERS},
numbered AS (
  SELECT m.index_code, m.cod, m.data, o.date_no, o.last_data,
    o.date_no - row_number() OVER (PARTITION BY m.index_code, m.cod ORDER BY m.data) AS island
  FROM members m JOIN ordered o USING (index_code, data)
)
SELECT index_code, cod, min(data) AS start_date, max(data) AS end_date, CAST(count(*) AS INT) AS dates,
  max(data) = max(last_data) AS open_ended
FROM numbered GROUP BY index_code, cod, island
"""

CONSTITUENT_BAR_COVERAGE_SQL = f"""
WITH {_COUNTED},
accepted AS (
  SELECT p.snapshot_id, p.index_code, d.data
  FROM page_one p JOIN full_snapshots USING (snapshot_id) JOIN complete USING (snapshot_id)
  JOIN parsed_dates d USING (snapshot_id)
  WHERE d.data IS NOT NULL
),
cods AS (SELECT DISTINCT snapshot_id, cod FROM snapshot),
hourly_days AS (
  SELECT DISTINCT symbol, CAST(timezone('America/Sao_Paulo', Datetime) AS DATE) AS trade_date
  FROM bar_feed WHERE "interval" = '1h'
)
SELECT a.snapshot_id, a.index_code, a.data, CAST(count(c.snapshot_id) AS INT) AS constituents,
  CAST(count(h.symbol) AS INT) AS with_bars,
  CASE WHEN count(c.snapshot_id) > 0 THEN count(h.symbol) / count(c.snapshot_id) END AS coverage
FROM accepted a LEFT JOIN cods c USING (snapshot_id)
LEFT JOIN hourly_days h ON h.symbol = c.cod || '.SA' AND h.trade_date = a.data
GROUP BY 1, 2, 3
"""

PORTFOLIO_CONSTITUENT_BARS_SQL = f"""
WITH {_COUNTED}, {_LATEST}
SELECT s.snapshot_id, s.page_number, s.pos, s.cod, s.data, h.Datetime AS bar_time, h.Close AS close, h.Volume AS volume
FROM snapshot s JOIN hourly h ON h.symbol = s.cod || '.SA' AND h.trade_date = s.data
"""

PORTFOLIO_MARKET_VALUE_SQL = f"""
WITH {_COUNTED}, {_LATEST},
priced AS (
  SELECT w.index_code, w.data, w.qty, d.close,
    w.qty IS NOT NULL AND d.close IS NOT NULL AS is_priced
  FROM weights w LEFT JOIN daily d ON d.symbol = w.cod || '.SA' AND d.trade_date = w.data AND d.close IS NOT NULL
)
SELECT index_code, data, CAST(count(*) AS INT) AS constituents, CAST(count(*) FILTER (WHERE is_priced) AS INT) AS priced,
  sum(qty * close) FILTER (WHERE is_priced) AS market_value
FROM priced GROUP BY 1, 2
"""

RETURN_CORRELATION_PAIRS_SQL = f"""
WITH {_COUNTED}, {_LATEST},
last_members AS (
  SELECT DISTINCT cod || '.SA' AS symbol FROM weights
  WHERE index_code = 'IQBV' AND data = (SELECT max(data) FROM weights WHERE index_code = 'IQBV')
),
r AS (SELECT symbol, trade_date, ret FROM returns WHERE ret IS NOT NULL AND symbol IN (SELECT symbol FROM last_members)),
pairs AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.ret AS x, b.ret AS y
  FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.symbol < b.symbol
)
SELECT symbol_a, symbol_b, CAST(count(*) AS INT) AS n,
  CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM pairs GROUP BY 1, 2 HAVING count(*) >= 20
"""

# Every index's portfolio in force on each trade date, with the last known price
# of each ticker on that date and on the trade date before.
_HELD = """
closes AS (SELECT symbol, trade_date, close FROM daily WHERE close IS NOT NULL),
dates AS (
  SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS date_before FROM (SELECT DISTINCT trade_date FROM daily)
),
in_force AS (
  SELECT w.index_code, d.trade_date, d.date_before, max(w.data) AS data
  FROM dates d JOIN (SELECT DISTINCT index_code, data FROM weights) w ON w.data <= d.trade_date GROUP BY 1, 2, 3
),
held AS (
  SELECT f.index_code, f.trade_date, f.data, w.cod, w.qty, p.close AS price, b.close AS price_before,
    w.qty IS NOT NULL AND p.close IS NOT NULL AND b.close IS NOT NULL AS is_priced
  FROM in_force f JOIN weights w USING (index_code, data)
  ASOF LEFT JOIN closes p ON p.symbol = w.cod || '.SA' AND p.trade_date <= f.trade_date
  ASOF LEFT JOIN closes b ON b.symbol = w.cod || '.SA' AND b.trade_date <= f.date_before
),
valued AS (
  SELECT index_code, trade_date, data, CAST(count(*) AS INT) AS constituents, CAST(count(*) FILTER (WHERE is_priced) AS INT) AS priced,
    sum(qty * price) FILTER (WHERE is_priced) AS value, sum(qty * price_before) FILTER (WHERE is_priced) AS prev_value
  FROM held GROUP BY 1, 2, 3
)
"""

INDEX_VALUE_SERIES_SQL = f"""
WITH {_COUNTED}, {_LATEST}, {_HELD}
SELECT *, product(CASE WHEN prev_value <> 0 THEN value / prev_value ELSE 1 END) OVER (
  PARTITION BY index_code ORDER BY trade_date) AS level
FROM valued
"""

INDEX_RETURN_CONTRIBUTIONS_SQL = f"""
WITH {_COUNTED}, {_LATEST}, {_HELD}
SELECT h.index_code, h.trade_date, h.cod, h.qty * h.price_before / v.prev_value AS weight,
  CASE WHEN h.price_before <> 0 THEN h.price / h.price_before - 1 END AS ret,
  h.qty * (h.price - h.price_before) / v.prev_value AS contribution
FROM held h JOIN valued v USING (index_code, trade_date)
WHERE h.is_priced AND v.prev_value <> 0
"""

SECURITY_MASTER_SQL = f"""
WITH {_COUNTED}, {_CURATED},
named AS (
  SELECT s.cod, s.asset, s.type FROM snapshot s JOIN page_one p USING (snapshot_id)
  WHERE s.cod IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.cod
    ORDER BY s.data DESC, p.fetched_at DESC, s.snapshot_id DESC, s.page_number, s.pos) = 1
),
current_members AS (
  SELECT cod, list(DISTINCT index_code ORDER BY index_code) AS indexes
  FROM weights w
  WHERE data = (SELECT max(data) FROM weights v WHERE v.index_code = w.index_code)
  GROUP BY cod
),
spans AS (
  SELECT regexp_replace(symbol, '\\.SA$', '') AS cod, CAST(min(bar_time) AS DATE) AS first_session,
    CAST(max(bar_time) AS DATE) AS last_session, CAST(count(DISTINCT CAST(bar_time AS DATE)) AS INT) AS sessions
  FROM curated GROUP BY ALL
)
SELECT cod AS codigo_acao, asset, type, coalesce(indexes, []) AS indexes, first_session, last_session, coalesce(sessions, 0) AS sessions
FROM named FULL JOIN spans USING (cod) LEFT JOIN current_members USING (cod)
"""
