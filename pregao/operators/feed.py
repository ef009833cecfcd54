"""Operators over the landed vendor bar feed.

The feed holds hourly (``1h``) and daily (``1d``) OHLCV bars, re-fetched and
revised over time. Everything here is a keyed aggregate or a window over
per-symbol daily sessions: the hot sentinel symbol is spread over many
(symbol, bar time) or (symbol, date) keys, and every aggregate has a map-side
partial step, so repeated fetches collapse before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.symbols import CANONICAL_SYMBOL, FEED_SUFFIX, SENTINEL, canonical_symbol, ticker_of_symbol
from pregao.session import materialize
from pregao.functions.timefns import EXCHANGE_ZONE, exchange_time, local_date, ntz_micros, wallclock, wallclock_to_micros

BAR_KEY = ["symbol", "interval", "Datetime"]
PRICE_FIELDS = ["Open", "High", "Low", "Close", "Volume"]
# Order of revisions of one bar: later fetch first, then larger Volume, Close,
# High, Low and Open. Struct comparison ranks nulls lowest, so under ``max``
# nulls come last.
REVISION_ORDER = ["fetched_at", "Volume", "Close", "High", "Low", "Open"]
SESSION_HOURS = (10, 16)


def with_exchange_time(feed: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Add ``exchange_time`` (wall clock, ms), ``trade_date`` and ``hour``."""
    wall = exchange_time(F.col("Datetime"), zone)
    return (
        feed.withColumn("exchange_time", wall)
        .withColumn("trade_date", F.to_date("exchange_time"))
        .withColumn("hour", F.hour("exchange_time"))
    )


def normalize(feed: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """The feed in raw-bar shape: columns by name, Datetime as naive exchange
    wall-clock time truncated to milliseconds; one row per input row."""
    return feed.select(
        "symbol",
        "interval",
        exchange_time(F.col("Datetime"), zone).alias("Datetime"),
        "Close",
        "High",
        "Low",
        "Open",
        "Volume",
        "fetched_at",
    )


def latest(feed: DataFrame) -> DataFrame:
    """One row per (symbol, interval, Datetime): its latest revision, with the
    number of copies and the first fetch time."""
    order = F.struct(*REVISION_ORDER)
    values = F.struct("Close", "High", "Low", "Open", "Volume", "fetched_at")
    return (
        feed.groupBy(*BAR_KEY)
        .agg(
            F.max_by(values, order).alias("_v"),
            F.count(F.lit(1)).alias("copies"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
        .select(*BAR_KEY, "_v.*", "copies", "first_fetched_at")
    )


def latest_hourly(feed: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Latest revisions of the hourly bars, with exchange time, date and hour."""
    return with_exchange_time(latest(feed.where(F.col("interval") == "1h")), zone)


def within_days(feed: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Feed rows that can belong to the trade dates ``first`` to ``last`` in any
    zone, as a range of the stored time that reaches the scan; none without dates."""
    if first is None or last is None:
        return feed.limit(0)
    start, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (first - dt.timedelta(1), last + dt.timedelta(2)))
    return feed.where(F.col("Datetime").between(F.lit(start), F.lit(end)))


def current_bars(feed: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """The latest hourly bar of each ticker and exchange time in milliseconds
    (of several within one, the later): ``codigo_acao, data_fechamento`` and the
    feed's prices and volume."""
    hourly = latest(feed.where((F.col("interval") == "1h") & F.col("symbol").endswith(FEED_SUFFIX)))
    return (
        hourly.groupBy(ticker_of_symbol(F.col("symbol")).alias("codigo_acao"), exchange_time(F.col("Datetime"), zone).alias("data_fechamento"))
        .agg(F.max_by(F.struct(*PRICE_FIELDS), "Datetime").alias("_v"))
        .select("codigo_acao", "data_fechamento", "_v.*")
    )


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """One OHLCV bar per (symbol, trade_date) from latest hourly bars.

    Open and close come from the earliest and latest bar even when null; high,
    low and volume ignore nulls.
    """
    return hourly.groupBy("symbol", "trade_date").agg(
        F.min_by("Open", "Datetime").alias("open"),
        F.max("High").alias("high"),
        F.min("Low").alias("low"),
        F.max_by("Close", "Datetime").alias("close"),
        F.sum("Volume").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("bars"),
    )


def weekly_rollup(daily: DataFrame) -> DataFrame:
    """One OHLCV bar per (symbol, Monday-to-Sunday week) from daily sessions."""
    monday = F.date_sub("trade_date", (F.dayofweek("trade_date") + 5) % 7)
    return (
        daily.withColumn("week_start", monday)
        .groupBy("symbol", "week_start")
        .agg(
            F.min_by("open", "trade_date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "trade_date").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).cast("int").alias("sessions"),
        )
    )


def _sessions(daily: DataFrame) -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def daily_returns(daily: DataFrame) -> DataFrame:
    """Close-to-close return over each symbol's own sessions with a close.

    The window holds one row per symbol and session, so its partitions are as
    long as the calendar, whatever the number of bars.
    """
    w = _sessions(daily)
    sessions = daily.where(F.col("close").isNotNull()).select("symbol", "trade_date", "close")
    prev_close = F.lag("close").over(w)
    return sessions.select(
        "symbol",
        "trade_date",
        "close",
        F.lag("trade_date").over(w).alias("prev_trade_date"),
        (F.try_divide("close", prev_close) - F.lit(1.0)).alias("ret"),
    )


def rolling_volatility(returns: DataFrame, sessions: int = 20) -> DataFrame:
    """Sample standard deviation of the non-null returns of each session and up
    to ``sessions - 1`` before it; null below two returns."""
    w = _sessions(returns).rowsBetween(-(sessions - 1), 0)
    n = F.count("ret").over(w)
    return returns.select(
        "symbol",
        "trade_date",
        F.when(n >= 2, F.stddev_samp("ret").over(w)).alias("vol20"),
        n.cast("int").alias("returns"),
    )


def moving_average_close(returns: DataFrame, sessions: int = 20) -> DataFrame:
    """Mean close of each session and up to ``sessions - 1`` before it."""
    w = _sessions(returns).rowsBetween(-(sessions - 1), 0)
    return returns.select(
        "symbol",
        "trade_date",
        F.avg("close").over(w).alias("ma20"),
        F.count("close").over(w).cast("int").alias("sessions"),
    )


def top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best returns per trade date, ties by symbol.

    The rank filter lets Spark cut every partition to ``k`` rows per date
    before the shuffle (window group limit).
    """
    w = Window.partitionBy("trade_date").orderBy(F.col("ret").desc(), F.col("symbol").asc())
    return (
        returns.where(F.col("ret").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("trade_date", F.col("rank").cast("int").alias("rank"), "symbol", "ret")
    )


def hourly_volume_profile(hourly: DataFrame) -> DataFrame:
    return (
        hourly.where(F.col("Volume").isNotNull())
        .groupBy("symbol", "hour")
        .agg(F.avg("Volume").alias("avg_volume"), F.count(F.lit(1)).alias("bars"))
        .select("symbol", F.col("hour").cast("int").alias("hour"), "avg_volume", "bars")
    )


def latest_session(feed: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Most recent daily-bar date and number of daily rows per exact symbol."""
    return (
        feed.where(F.col("interval") == "1d")
        .groupBy("symbol")
        .agg(
            F.max(local_date(F.col("Datetime"), zone)).alias("latest_date"),
            F.count(F.lit(1)).alias("daily_bars"),
        )
    )


def symbol_anomalies(feed: DataFrame) -> DataFrame:
    """Symbol texts that are not in canonical form, with row counts.

    Counting is one partial-then-final aggregate; the per-symbol counts (one
    row per distinct symbol text) are then joined to themselves.
    """
    counts = feed.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    flagged = counts.select(
        "symbol",
        canonical_symbol(F.col("symbol")).alias("canonical"),
        "rows",
    ).withColumn("conforms", F.col("canonical").rlike(CANONICAL_SYMBOL))
    flagged = flagged.where((F.col("symbol") != F.col("canonical")) | ~F.col("conforms"))
    exact = counts.select(F.col("symbol").alias("canonical"), F.col("rows").alias("canonical_rows"))
    return flagged.join(exact, "canonical", "left").select(
        "symbol",
        "canonical",
        "conforms",
        "rows",
        F.coalesce("canonical_rows", F.lit(0)).cast("bigint").alias("canonical_rows"),
    )


def late_bars(feed: DataFrame, late_after_seconds: int = 86400, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Per trade date and interval: rows, rows fetched over a day after the bar
    ended, and the largest lag in whole seconds (rounded down)."""
    span = F.when(F.col("interval") == "1d", F.lit(86400)).otherwise(F.lit(3600)).cast("bigint")
    end_us = F.unix_micros("Datetime") + span * F.lit(1000000)
    lag = F.floor((F.unix_micros("fetched_at") - end_us) / F.lit(1000000)).cast("bigint")
    return (
        feed.select(local_date(F.col("Datetime"), zone).alias("trade_date"), "interval", lag.alias("lag"))
        .groupBy("trade_date", "interval")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > late_after_seconds).alias("late_rows"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def _bit(position: Column) -> Column:
    return F.pow(F.lit(2), position).cast("int")


def intraday_gaps(hourly: DataFrame, hours: tuple[int, int] = SESSION_HOURS) -> DataFrame:
    """Symbol-days missing any expected session hour.

    Present hours are folded into a bit mask with ``bit_or``, a fixed-width
    aggregate that runs in the hash aggregate, instead of collecting sets.
    """
    first, last = hours
    in_session = F.col("hour").between(first, last)
    bit = F.when(in_session, _bit(F.col("hour") - first)).otherwise(F.lit(0))
    masks = hourly.groupBy("symbol", "trade_date").agg(F.bit_or(bit).alias("_mask"))
    expected = F.sequence(F.lit(first), F.lit(last))
    missing = F.filter(expected, lambda h: F.col("_mask").bitwiseAND(_bit(h - first)) == 0)
    full = (1 << (last - first + 1)) - 1
    return masks.where(F.col("_mask") != full).select(
        "symbol",
        "trade_date",
        F.bit_count("_mask").cast("int").alias("present"),
        missing.alias("missing"),
    )


def revision_audit(feed: DataFrame) -> DataFrame:
    """Bars whose fetches hold more than one distinct (O, H, L, C, V).

    Rows are first folded per (bar, values) so repeats collapse map-side; the
    second aggregate counts versions and keeps the first and last fetch.
    """
    first_order = F.struct(*REVISION_ORDER)
    per_version = feed.groupBy(*BAR_KEY, *PRICE_FIELDS).agg(
        F.min(first_order).alias("_first"),
        F.max(first_order).alias("_last"),
    )
    per_bar = per_version.groupBy(*BAR_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return per_bar.where(F.col("versions") > 1).select(
        *BAR_KEY,
        "versions",
        F.col("_first.Close").alias("first_close"),
        F.col("_first.Volume").alias("first_volume"),
        F.col("_last.Close").alias("last_close"),
        F.col("_last.Volume").alias("last_volume"),
    )


def _flag(cond: Column, reason: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(reason))


def validation_reasons(symbol_pattern: str = CANONICAL_SYMBOL) -> Column:
    """Rules a feed row breaks, in ascending order of their names."""
    o, h, lo, c, v = (F.col(x) for x in ("Open", "High", "Low", "Close", "Volume"))
    reasons = F.array(
        _flag(~F.col("symbol").rlike(symbol_pattern), "bad_symbol"),
        _flag(h < lo, "high_below_low"),
        _flag((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0) | (v < 0), "negative"),
        _flag(o.isNull() | h.isNull() | lo.isNull() | c.isNull(), "null_price"),
        _flag(v.isNull(), "null_volume"),
        _flag((h >= lo) & ((o < lo) | (o > h) | (c < lo) | (c > h)), "outside_range"),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def validate(feed: DataFrame) -> DataFrame:
    """Every feed row with the list of rules it breaks (empty when clean)."""
    return feed.withColumn("reasons", validation_reasons())


def _judged(feed: DataFrame) -> DataFrame:
    """Landed rows with their symbol in canonical form and the rules they break."""
    landed = feed.withColumn("landed_symbol", F.col("symbol")).withColumn("symbol", canonical_symbol(F.col("symbol")))
    unknown = F.when(F.col("interval").isin("1h", "1d"), F.array().cast("array<string>")).otherwise(F.array(F.lit("bad_interval")))
    return landed.withColumn("reasons", F.concat(unknown, validation_reasons()))


def curated_bars(feed: DataFrame, zone: str = EXCHANGE_ZONE) -> tuple[DataFrame, DataFrame]:
    """One sound bar per symbol, interval and period, and the rows set aside.

    Symbols are brought into canonical form before they are judged, and times to
    the start of their hour or date, so that case, white space and stray seconds do
    not split a series. A row that breaks a rule is set aside with its ``reasons``,
    whatever was fetched later, so it never hides a sound one.
    """
    judged = _judged(feed)
    wall = wallclock(F.col("Datetime"), zone)
    period = F.when(F.col("interval") == "1h", F.date_trunc("hour", wall)).otherwise(F.date_trunc("day", wall)).cast("timestamp_ntz")
    sound = judged.where(F.size("reasons") == 0).groupBy("symbol", "interval", period.alias("bar_time"))
    best = F.max_by(F.struct("Close", "High", "Low", "Open", "Volume", "fetched_at"), F.struct(*REVISION_ORDER))
    return sound.agg(best.alias("_v")).select("symbol", "interval", "bar_time", "_v.*"), judged.where(F.size("reasons") > 0)


def trading_spans(feed: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """First and last date with a sound bar of each ticker, and how many such dates.

    Dates need no choice between revisions, so rows shrink to ticker-dates before
    they are shuffled.
    """
    ticker = F.regexp_replace("symbol", r"\.SA$", "").alias("codigo_acao")
    sound = _judged(feed).where(F.size("reasons") == 0)
    days = sound.select(ticker, local_date(F.col("Datetime"), zone).alias("day")).distinct()
    return days.groupBy("codigo_acao").agg(
        F.min("day").alias("first_session"), F.max("day").alias("last_session"), F.count("*").cast("int").alias("sessions")
    )


def _close(a: Column, b: Column, rel: float) -> Column:
    near = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def _diff_fields(fields: list[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(~cond, F.lit(name)) for name, cond in fields]), lambda x: x.isNotNull())


def daily_bar_reconcile(feed: DataFrame, rel: float = 1e-9, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Vendor daily bars against the rollup of its hourly bars, per symbol-day."""
    vendor = (
        latest(feed.where(F.col("interval") == "1d"))
        .withColumn("trade_date", local_date(F.col("Datetime"), zone))
        .groupBy("symbol", "trade_date")
        .agg(F.max_by(F.struct("Open", "High", "Low", "Close", "Volume"), "Datetime").alias("d"))
    )
    rolled = daily_rollup(latest_hourly(feed, zone)).select(
        "symbol", "trade_date", F.struct("open", "high", "low", "close", "volume").alias("h")
    )
    both = vendor.join(rolled, ["symbol", "trade_date"], "full_outer")
    d, h = F.col("d"), F.col("h")
    checks = [
        ("close", _close(d["Close"], h["close"], rel)),
        ("high", _close(d["High"], h["high"], rel)),
        ("low", _close(d["Low"], h["low"], rel)),
        ("open", _close(d["Open"], h["open"], rel)),
        ("volume", d["Volume"].eqNullSafe(h["volume"])),
    ]
    diffs = _diff_fields(checks)
    status = (
        F.when(h.isNull(), "daily_only")
        .when(d.isNull(), "hourly_only")
        .when(F.size(diffs) == 0, "match")
        .otherwise("mismatch")
    )
    return both.select(
        "symbol",
        "trade_date",
        status.alias("status"),
        F.when(status == "mismatch", diffs).otherwise(F.array().cast("array<string>")).alias("diffs"),
    )


def trading_calendar(feed: DataFrame, sentinel: str = SENTINEL, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Every calendar date between the first and last trade date of the feed,
    with its status and distinct daily and hourly symbols.

    The per-date table (one row per date) is checkpointed; the date axis is
    one row per calendar day between its scalar bounds, so its size is set by
    the span of dates, not the rows.
    """
    per_symbol = (
        feed.select("symbol", "interval", local_date(F.col("Datetime"), zone).alias("trade_date"))
        .groupBy("trade_date", "interval", "symbol")
        .agg(F.lit(1).alias("_one"))
    )
    per_date = materialize(per_symbol.groupBy("trade_date").agg(
        F.count_if(F.col("interval") == "1d").alias("daily_symbols"),
        F.count_if(F.col("interval") == "1h").alias("hourly_symbols"),
        F.max((F.col("interval") == "1d") & (F.col("symbol") == sentinel)).alias("sentinel_daily"),
    ))
    lo = per_date.select(F.min("trade_date")).scalar()
    hi = per_date.select(F.max("trade_date")).scalar()
    axis = per_date.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("trade_date"))
    joined = axis.join(per_date, "trade_date", "left")
    weekend = F.dayofweek("trade_date").isin(1, 7)
    status = (
        F.when(F.col("daily_symbols").isNotNull(), "session").when(weekend, "weekend").otherwise("holiday")
    )
    return joined.select(
        "trade_date",
        status.alias("status"),
        F.coalesce("daily_symbols", F.lit(0)).cast("bigint").alias("daily_symbols"),
        F.coalesce("hourly_symbols", F.lit(0)).cast("bigint").alias("hourly_symbols"),
        F.coalesce("sentinel_daily", F.lit(False)).alias("sentinel_daily"),
    )


def sentinel_publication_delay(
    feed: DataFrame,
    sentinel: str = SENTINEL,
    close_hour: int = 17,
    gate_hour_utc: int = 23,
    zone: str = EXCHANGE_ZONE,
) -> DataFrame:
    """Per sentinel trade date: first fetch of its daily bar, the delay after
    the exchange close, and whether it was out by the gate's firing time."""
    sentinel_rows = feed.where(F.col("symbol") == sentinel).select(
        "interval", "fetched_at", local_date(F.col("Datetime"), zone).alias("trade_date")
    )
    dates = sentinel_rows.where(F.col("interval") == "1h").select("trade_date").distinct()
    firsts = (
        sentinel_rows.where(F.col("interval") == "1d")
        .groupBy("trade_date")
        .agg(F.min("fetched_at").alias("first_daily_fetch"))
    )
    day_start = F.col("trade_date").cast("timestamp_ntz")
    close_us = wallclock_to_micros(day_start + F.make_dt_interval(F.lit(0), F.lit(close_hour)), zone)
    gate_us = ntz_micros(day_start + F.make_dt_interval(F.lit(0), F.lit(gate_hour_utc)))
    fetch_us = F.unix_micros("first_daily_fetch")
    return dates.join(firsts, "trade_date", "left").select(
        "trade_date",
        "first_daily_fetch",
        ((fetch_us - close_us) / F.lit(60000000.0)).alias("delay_minutes"),
        F.coalesce(fetch_us <= gate_us, F.lit(False)).alias("open_at_2300"),
    )


def approx_distinct_symbols_daily(feed: DataFrame, rsd: float = 0.01, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """HyperLogLog++ estimate of distinct hourly symbols per trade date."""
    return (
        feed.where(F.col("interval") == "1h")
        .select("symbol", local_date(F.col("Datetime"), zone).alias("trade_date"))
        .groupBy("trade_date")
        .agg(
            F.approx_count_distinct("symbol", rsd).alias("approx_symbols"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def volume_quantiles(hourly_latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of hourly volume per symbol.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a hot
    symbol costs memory set by ``accuracy``, not by its row count.
    """
    q = F.percentile_approx("Volume", [0.5, 0.9, 0.99], accuracy)
    return (
        hourly_latest.where(F.col("Volume").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "symbol",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def heavy_symbols(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``share`` of all feed rows.

    The per-symbol counts come from a partial-then-final aggregate, whose
    shuffle carries one row per symbol per task; the table's row count is a
    scalar subquery, so no single task sees the whole table.
    """
    counts = feed.groupBy("symbol").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = feed.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_rows") >= total * F.lit(share))


def raw_feed_reconcile(raw_refined: DataFrame, feed: DataFrame, rel: float = 1e-9, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Raw-zone hourly bars against the vendor's latest hourly bars, per
    (ticker, exchange wall-clock time), over the ticker-days the raw zone has.

    ``raw_refined`` holds raw rows with their ticker in ``codigo_acao``.
    """
    raw = raw_refined.where(F.col("codigo_acao") != "UNKNOWN_TICKER").select(
        F.col("codigo_acao").alias("ticker"), "Datetime", *PRICE_FIELDS
    )
    raw_keys = raw.groupBy("ticker", "Datetime").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.min(F.struct(*PRICE_FIELDS)).alias("_lo"),
        F.max(F.struct(*PRICE_FIELDS)).alias("_hi"),
    )
    days = materialize(raw.select("ticker", F.to_date("Datetime").alias("_day")).distinct())
    near = within_days(feed, *days.agg(F.min("_day"), F.max("_day")).first())
    hourly = near.where((F.col("interval") == "1h") & F.col("symbol").endswith(FEED_SUFFIX))
    hourly = hourly.withColumn("ticker", ticker_of_symbol(F.col("symbol"))).withColumn(
        "_day", F.to_date(exchange_time(F.col("Datetime"), zone))
    )
    fed = latest(hourly.join(days, ["ticker", "_day"], "left_semi")).select(
        ticker_of_symbol(F.col("symbol")).alias("ticker"),
        exchange_time(F.col("Datetime"), zone).alias("Datetime"),
        F.col("Datetime").alias("_instant"),
        *PRICE_FIELDS,
    )
    fed_keys = fed.groupBy("ticker", "Datetime").agg(
        F.max_by(F.struct(*PRICE_FIELDS), "_instant").alias("_f")
    )
    both = raw_keys.join(fed_keys, ["ticker", "Datetime"], "full_outer")
    lo, f = F.col("_lo"), F.col("_f")
    agree = (
        _close(lo["Open"], f["Open"], rel)
        & _close(lo["High"], f["High"], rel)
        & _close(lo["Low"], f["Low"], rel)
        & _close(lo["Close"], f["Close"], rel)
        & lo["Volume"].eqNullSafe(f["Volume"])
    )
    status = (
        F.when(lo.isNotNull() & ~lo.eqNullSafe(F.col("_hi")), "raw_conflict")
        .when(f.isNull(), "raw_only")
        .when(lo.isNull(), "feed_only")
        .when(agree, "match")
        .otherwise("mismatch")
    )
    return both.select(
        "ticker",
        "Datetime",
        status.alias("status"),
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
    )
