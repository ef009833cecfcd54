"""Reference SQL (DuckDB dialect) stating what the bar-feed jobs return.

Each constant reads the landed tables as views named after them; tests run
it in DuckDB and compare with the Spark job of the same name.
"""

# Latest revision of every bar, ranked by the feed's revision order.
_LATEST = """
ranked AS (
  SELECT *,
    row_number() OVER (
      PARTITION BY symbol, "interval", Datetime
      ORDER BY fetched_at DESC, Volume DESC NULLS LAST, Close DESC NULLS LAST,
               High DESC NULLS LAST, Low DESC NULLS LAST, Open DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY symbol, "interval", Datetime) AS copies,
    min(fetched_at) OVER (PARTITION BY symbol, "interval", Datetime) AS first_fetched_at
  FROM bar_feed
),
latest AS (
  SELECT symbol, "interval", Datetime, Close, High, Low, Open, Volume, fetched_at, copies, first_fetched_at
  FROM ranked WHERE rn = 1
),
hourly AS (
  SELECT *,
    date_trunc('millisecond', timezone('America/Sao_Paulo', Datetime)) AS ex,
    CAST(timezone('America/Sao_Paulo', Datetime) AS DATE) AS trade_date,
    hour(timezone('America/Sao_Paulo', Datetime)) AS hr
  FROM latest WHERE "interval" = '1h'
),
daily AS (
  SELECT symbol, trade_date,
    first(Open ORDER BY Datetime) AS open, max(High) AS high, min(Low) AS low,
    last(Close ORDER BY Datetime) AS close, sum(Volume) AS volume, CAST(count(*) AS INT) AS bars
  FROM hourly GROUP BY symbol, trade_date
),
returns AS (
  SELECT symbol, trade_date, close,
    lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_trade_date,
    close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS ret
  FROM daily WHERE close IS NOT NULL
)
"""

BAR_FEED_LATEST_SQL = f"WITH {_LATEST} SELECT * FROM latest"

BAR_FEED_NORMALIZE_SQL = """
SELECT symbol, "interval", date_trunc('millisecond', timezone('America/Sao_Paulo', Datetime)) AS Datetime,
  Close, High, Low, Open, Volume, fetched_at
FROM bar_feed
"""

DAILY_OHLCV_ROLLUP_SQL = f"WITH {_LATEST} SELECT * FROM daily"

WEEKLY_OHLCV_ROLLUP_SQL = f"""
WITH {_LATEST}
SELECT symbol, CAST(date_trunc('week', trade_date) AS DATE) AS week_start,
  first(open ORDER BY trade_date) AS open, max(high) AS high, min(low) AS low,
  last(close ORDER BY trade_date) AS close, sum(volume) AS volume, CAST(count(*) AS INT) AS sessions
FROM daily GROUP BY 1, 2
"""

DAILY_RETURNS_SQL = f"WITH {_LATEST} SELECT * FROM returns"

ROLLING_VOLATILITY_SQL = f"""
WITH {_LATEST}
SELECT symbol, trade_date,
  CASE WHEN count(ret) OVER w >= 2 THEN stddev_samp(ret) OVER w END AS vol20,
  CAST(count(ret) OVER w AS INT) AS returns
FROM returns
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

MOVING_AVERAGE_CLOSE_SQL = f"""
WITH {_LATEST}
SELECT symbol, trade_date, avg(close) OVER w AS ma20, CAST(count(close) OVER w AS INT) AS sessions
FROM returns
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

TOP_MOVERS_DAILY_SQL = f"""
WITH {_LATEST},
ranked_returns AS (
  SELECT trade_date, symbol, ret,
    CAST(row_number() OVER (PARTITION BY trade_date ORDER BY ret DESC, symbol ASC) AS INT) AS rank
  FROM returns WHERE ret IS NOT NULL
)
SELECT trade_date, rank, symbol, ret FROM ranked_returns WHERE rank <= 5
"""

HOURLY_VOLUME_PROFILE_SQL = f"""
WITH {_LATEST}
SELECT symbol, CAST(hr AS INT) AS hour, avg(Volume) AS avg_volume, count(*) AS bars
FROM hourly WHERE Volume IS NOT NULL GROUP BY 1, 2
"""

LATEST_SESSION_SQL = """
SELECT symbol, max(CAST(timezone('America/Sao_Paulo', Datetime) AS DATE)) AS latest_date, count(*) AS daily_bars
FROM bar_feed WHERE "interval" = '1d' GROUP BY symbol
"""

FEED_SYMBOL_ANOMALIES_SQL = """
WITH counts AS (SELECT symbol, count(*) AS rows FROM bar_feed GROUP BY symbol),
flagged AS (
  SELECT symbol, upper(trim(symbol, ' ' || chr(9) || chr(10) || chr(13))) AS canonical, rows FROM counts
)
SELECT f.symbol, f.canonical, regexp_full_match(f.canonical, '[A-Z]{4}[0-9]{1,2}\\.SA') AS conforms,
  f.rows, coalesce(c.rows, 0) AS canonical_rows
FROM flagged f LEFT JOIN counts c ON c.symbol = f.canonical
WHERE f.symbol <> f.canonical OR NOT regexp_full_match(f.canonical, '[A-Z]{4}[0-9]{1,2}\\.SA')
"""

LATE_BAR_REPORT_SQL = """
WITH lags AS (
  SELECT CAST(timezone('America/Sao_Paulo', Datetime) AS DATE) AS trade_date, "interval",
    CAST(floor((epoch_us(fetched_at) - epoch_us(Datetime)
      - CASE WHEN "interval" = '1d' THEN 86400000000 ELSE 3600000000 END) / 1000000.0) AS BIGINT) AS lag
  FROM bar_feed
)
SELECT trade_date, "interval", count(*) AS rows, count(*) FILTER (WHERE lag > 86400) AS late_rows,
  max(lag) AS max_lag_seconds
FROM lags GROUP BY 1, 2
"""

INTRADAY_GAP_REPORT_SQL = f"""
WITH {_LATEST},
present AS (
  SELECT symbol, trade_date, list_distinct(list(hr) FILTER (WHERE hr BETWEEN 10 AND 16)) AS hours
  FROM hourly GROUP BY symbol, trade_date
)
SELECT symbol, trade_date, CAST(len(hours) AS INT) AS present,
  list_filter([10, 11, 12, 13, 14, 15, 16], lambda h: NOT list_contains(hours, h)) AS missing
FROM present WHERE len(hours) < 7
"""

BAR_REVISION_AUDIT_SQL = """
WITH firsts AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, "interval", Datetime
      ORDER BY fetched_at ASC, Volume ASC NULLS FIRST, Close ASC NULLS FIRST, High ASC NULLS FIRST,
               Low ASC NULLS FIRST, Open ASC NULLS FIRST) AS fn,
    row_number() OVER (PARTITION BY symbol, "interval", Datetime
      ORDER BY fetched_at DESC, Volume DESC NULLS LAST, Close DESC NULLS LAST, High DESC NULLS LAST,
               Low DESC NULLS LAST, Open DESC NULLS LAST) AS ln
  FROM bar_feed
),
versions AS (
  SELECT symbol, "interval", Datetime, CAST(count(DISTINCT (Open, High, Low, Close, Volume)) AS INT) AS versions
  FROM bar_feed GROUP BY 1, 2, 3
)
SELECT v.symbol, v."interval", v.Datetime, v.versions,
  f.Close AS first_close, f.Volume AS first_volume, l.Close AS last_close, l.Volume AS last_volume
FROM versions v
JOIN firsts f ON f.symbol = v.symbol AND f."interval" = v."interval" AND f.Datetime = v.Datetime AND f.fn = 1
JOIN firsts l ON l.symbol = v.symbol AND l."interval" = v."interval" AND l.Datetime = v.Datetime AND l.ln = 1
WHERE v.versions > 1
"""

BAR_VALIDATION_QUARANTINE_SQL = """
WITH flagged AS (
  SELECT symbol, "interval", Datetime, fetched_at,
    list_filter([
      CASE WHEN NOT coalesce(regexp_full_match(symbol, '[A-Z]{4}[0-9]{1,2}\\.SA'), false) THEN 'bad_symbol' END,
      CASE WHEN coalesce(High < Low, false) THEN 'high_below_low' END,
      CASE WHEN coalesce(Open <= 0, false) OR coalesce(High <= 0, false) OR coalesce(Low <= 0, false)
             OR coalesce(Close <= 0, false) OR coalesce(Volume < 0, false) THEN 'negative' END,
      CASE WHEN Open IS NULL OR High IS NULL OR Low IS NULL OR Close IS NULL THEN 'null_price' END,
      CASE WHEN Volume IS NULL THEN 'null_volume' END,
      CASE WHEN coalesce(High >= Low AND (Open < Low OR Open > High OR Close < Low OR Close > High), false)
           THEN 'outside_range' END
    ], lambda r: r IS NOT NULL) AS reasons
  FROM bar_feed
)
SELECT * FROM flagged WHERE len(reasons) > 0
"""

TRADING_CALENDAR_SQL = """
WITH rows AS (
  SELECT DISTINCT CAST(timezone('America/Sao_Paulo', Datetime) AS DATE) AS trade_date, "interval", symbol
  FROM bar_feed
),
per_date AS (
  SELECT trade_date,
    count(*) FILTER (WHERE "interval" = '1d') AS daily_symbols,
    count(*) FILTER (WHERE "interval" = '1h') AS hourly_symbols,
    bool_or("interval" = '1d' AND symbol = 'QXPR4.SA') AS sentinel_daily
  FROM rows GROUP BY trade_date
),
axis AS (
  SELECT CAST(d AS DATE) AS trade_date
  FROM (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM per_date) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(d)
)
SELECT a.trade_date,
  CASE WHEN p.trade_date IS NOT NULL THEN 'session'
       WHEN isodow(a.trade_date) IN (6, 7) THEN 'weekend' ELSE 'holiday' END AS status,
  coalesce(p.daily_symbols, 0) AS daily_symbols, coalesce(p.hourly_symbols, 0) AS hourly_symbols,
  coalesce(p.sentinel_daily, false) AS sentinel_daily
FROM axis a LEFT JOIN per_date p USING (trade_date)
"""

SENTINEL_PUBLICATION_DELAY_SQL = """
WITH s AS (
  SELECT "interval", fetched_at, CAST(timezone('America/Sao_Paulo', Datetime) AS DATE) AS trade_date
  FROM bar_feed WHERE symbol = 'QXPR4.SA'
),
dates AS (SELECT DISTINCT trade_date FROM s WHERE "interval" = '1h'),
firsts AS (SELECT trade_date, min(fetched_at) AS first_daily_fetch FROM s WHERE "interval" = '1d' GROUP BY 1)
SELECT d.trade_date, f.first_daily_fetch,
  (epoch_us(f.first_daily_fetch) - epoch_us(timezone('America/Sao_Paulo', d.trade_date + INTERVAL 17 HOUR))) / 60000000.0
    AS delay_minutes,
  coalesce(epoch_us(f.first_daily_fetch) <= epoch_us(timezone('UTC', d.trade_date + INTERVAL 23 HOUR)), false) AS open_at_2300
FROM dates d LEFT JOIN firsts f USING (trade_date)
"""

DAILY_BAR_RECONCILE_SQL = f"""
WITH {_LATEST},
vendor AS (
  SELECT symbol, CAST(timezone('America/Sao_Paulo', Datetime) AS DATE) AS trade_date,
    arg_max((Open, High, Low, Close, Volume), Datetime) AS d
  FROM latest WHERE "interval" = '1d' GROUP BY 1, 2
),
pairs AS (
  SELECT coalesce(v.symbol, h.symbol) AS symbol, coalesce(v.trade_date, h.trade_date) AS trade_date,
    v.d IS NOT NULL AS has_d, h.symbol IS NOT NULL AS has_h,
    v.d[1] AS d_open, v.d[2] AS d_high, v.d[3] AS d_low, v.d[4] AS d_close, v.d[5] AS d_volume,
    h.open, h.high, h.low, h.close, h.volume
  FROM vendor v FULL OUTER JOIN daily h ON v.symbol = h.symbol AND v.trade_date = h.trade_date
),
checked AS (
  SELECT *, list_filter([
      CASE WHEN NOT (d_close IS NOT DISTINCT FROM close OR coalesce(abs(d_close - close) <= 1e-9 * greatest(abs(d_close), abs(close)), false)) THEN 'close' END,
      CASE WHEN NOT (d_high IS NOT DISTINCT FROM high OR coalesce(abs(d_high - high) <= 1e-9 * greatest(abs(d_high), abs(high)), false)) THEN 'high' END,
      CASE WHEN NOT (d_low IS NOT DISTINCT FROM low OR coalesce(abs(d_low - low) <= 1e-9 * greatest(abs(d_low), abs(low)), false)) THEN 'low' END,
      CASE WHEN NOT (d_open IS NOT DISTINCT FROM open OR coalesce(abs(d_open - open) <= 1e-9 * greatest(abs(d_open), abs(open)), false)) THEN 'open' END,
      CASE WHEN d_volume IS DISTINCT FROM volume THEN 'volume' END
    ], lambda x: x IS NOT NULL) AS diffs
  FROM pairs
)
SELECT symbol, trade_date,
  CASE WHEN NOT has_h THEN 'daily_only' WHEN NOT has_d THEN 'hourly_only'
       WHEN len(diffs) = 0 THEN 'match' ELSE 'mismatch' END AS status,
  CASE WHEN has_h AND has_d AND len(diffs) > 0 THEN diffs ELSE CAST([] AS VARCHAR[]) END AS diffs
FROM checked
"""

APPROX_HEAVY_SYMBOLS_SQL = """
SELECT symbol, count(*) AS approx_rows FROM bar_feed GROUP BY symbol
HAVING count(*) >= 0.01 * (SELECT count(*) FROM bar_feed)
"""

FEED_LATEST_UPSERT_SQL = f"""
WITH {_LATEST}
SELECT symbol, "interval", Datetime, Close, High, Low, Open, Volume, fetched_at FROM latest
"""

# Landed rows with their canonical symbol, the start of their period and whether
# they break a rule, and the best sound row of each period.
_CURATED = """
placed AS (
  SELECT *, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS canonical,
    date_trunc(CASE WHEN "interval" = '1h' THEN 'hour' ELSE 'day' END, timezone('America/Sao_Paulo', Datetime)) AS bar_time
  FROM bar_feed
),
sound AS (
  SELECT * FROM placed
  WHERE "interval" IN ('1h', '1d') AND regexp_full_match(canonical, '[A-Z]{4}[0-9]{1,2}\\.SA')
    AND Open > 0 AND High > 0 AND Low > 0 AND Close > 0 AND Volume >= 0
    AND High >= Low AND Open BETWEEN Low AND High AND Close BETWEEN Low AND High
),
curated AS (
  SELECT canonical AS symbol, "interval", CAST(bar_time AS TIMESTAMP) AS bar_time, Close, High, Low, Open, Volume, fetched_at
  FROM sound
  QUALIFY row_number() OVER (PARTITION BY canonical, "interval", bar_time
    ORDER BY fetched_at DESC, Volume DESC, Close DESC, High DESC, Low DESC, Open DESC) = 1
)
"""

CURATED_BAR_HISTORY_SQL = f"WITH {_CURATED} SELECT * FROM curated"
