"""The daily ingest as table operators: run dates, the market-close gate, the
selected tickers of each run and the bars they land.

Runs, run dates and selected ticker-days are small tables that grow with the
number of runs; bars are joined to them by (symbol, trade date), so each key
meets at most one day of one symbol's bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.paths import UNKNOWN_TICKER, decode_path, path_date, path_ticker, raw_path
from pregao.functions.symbols import SENTINEL, vendor_symbol
from pregao.functions.timefns import BUSINESS_ZONE, EXCHANGE_ZONE, exchange_time, local_date, utc_wallclock

DEFAULT_BUCKET = "mktlake-demo-4821"


def run_date(business_zone: str = BUSINESS_ZONE) -> Column:
    """A run's date: its override, else the date of ``fired_at`` in the
    business zone."""
    return F.coalesce(F.col("run_date_override"), local_date(F.col("fired_at"), business_zone))


def business_dates(runs: DataFrame, business_zone: str = BUSINESS_ZONE) -> DataFrame:
    """Business date, effective run date and the feed's day bounds per run."""
    business = local_date(F.col("fired_at"), business_zone)
    day = F.coalesce(F.col("run_date_override"), business)
    return runs.select(
        "run_id",
        business.alias("business_date"),
        day.alias("run_date"),
        F.date_format(day, "yyyy-MM-dd").alias("day_start"),
        F.date_format(F.date_add(day, 1), "yyyy-MM-dd").alias("day_end"),
        (F.dayofweek(day).between(2, 6)).alias("weekday"),
    )


def sentinel_dates(feed: DataFrame, sentinel: str = SENTINEL, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Distinct trade dates on which the sentinel has a daily bar."""
    return (
        feed.where((F.col("symbol") == sentinel) & (F.col("interval") == "1d"))
        .select(local_date(F.col("Datetime"), zone).alias("trade_date"))
        .distinct()
    )


def gate(runs: DataFrame, feed: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """Gate state of every distinct run date, evaluated once per date."""
    dates = runs.select(run_date().alias("run_date")).groupBy("run_date").agg(F.count(F.lit(1)).alias("runs"))
    open_dates = sentinel_dates(feed, sentinel).select(F.col("trade_date").alias("run_date"), F.lit(True).alias("_open"))
    return dates.join(open_dates, "run_date", "left").select(
        "run_date", F.coalesce("_open", F.lit(False)).alias("gate_open"), "runs"
    )


def gate_asof(runs: DataFrame, feed: DataFrame, sentinel: str = SENTINEL, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Each run's gate as the feed looked when it fired: open when the latest
    sentinel daily bar fetched by then is dated the run date.

    Runs and fetches are put in one line per UTC day, along which a running
    maximum gives each run the latest bar fetched that day; earlier days come from
    a running maximum over one row per day. Both grow with the rows, not with
    runs times fetches.
    """
    fetches = feed.where((F.col("symbol") == sentinel) & (F.col("interval") == "1d")).select(
        F.col("fetched_at").alias("at"), local_date(F.col("Datetime"), zone).alias("trade_date")
    )
    fired = runs.select("run_id", run_date().alias("run_date"), F.col("fired_at").alias("at"), F.lit(True).alias("run"))
    line = fired.unionByName(fetches, allowMissingColumns=True).withColumn("day", utc_wallclock(F.col("at")).cast("date"))
    so_far = Window.partitionBy("day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = line.groupBy("day").agg(F.max("trade_date").alias("_max"))
    before = per_day.select("day", F.max("_max").over(earlier).alias("_before"))
    found = line.withColumn("_same_day", F.max("trade_date").over(so_far)).where("run").join(before, "day")
    latest = F.greatest("_before", "_same_day")
    return found.select(
        "run_id",
        "run_date",
        latest.alias("latest_sentinel_date"),
        F.coalesce(latest == F.col("run_date"), F.lit(False)).alias("gate_open"),
    )


def wanted_days(runs_gated: DataFrame, universe: DataFrame) -> DataFrame:
    """Distinct (symbol, run_date) that open runs selected."""
    return universe.join(runs_gated.where("gate_open"), "run_id").select("symbol", "run_date").distinct()


def hourly_days(feed: DataFrame, wanted: DataFrame | None = None, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Distinct (symbol, trade_date) having an hourly bar, by exchange time; only
    those in ``wanted`` (``symbol, run_date``) if given."""
    days = feed.where(F.col("interval") == "1h").select(
        "symbol", F.to_date(exchange_time(F.col("Datetime"), zone)).alias("trade_date")
    )
    if wanted is not None:
        days = days.join(wanted.withColumnRenamed("run_date", "trade_date"), ["symbol", "trade_date"], "left_semi")
    return days.distinct()


def runs_with_gate(runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Every run with its run date and its date's gate state."""
    gates = gate(runs, feed).select("run_date", "gate_open")
    return runs.select("run_id", "ticker_limit", run_date().alias("run_date")).join(gates, "run_date")


def selected_entries(runs_gated: DataFrame, universe: DataFrame, days: DataFrame) -> DataFrame:
    """Selected entries of every run with its gate and whether its ticker has
    hourly bars on the run date."""
    has = days.select("symbol", F.col("trade_date").alias("run_date"), F.lit(True).alias("_bars"))
    entries = universe.join(runs_gated.select("run_id", "run_date", "gate_open"), "run_id")
    return entries.join(has, ["symbol", "run_date"], "left").withColumn(
        "has_bars", F.coalesce("_bars", F.lit(False))
    ).drop("_bars")


def tickers_without_bars(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("gate_open") & ~F.col("has_bars")).select("run_id", "ordinal", "run_date", "cod")


def ingest_report(runs_gated: DataFrame, page_one: DataFrame, entries: DataFrame) -> DataFrame:
    """Per run: gate, whether page 1 landed, and requested, saved and skipped
    ticker counts."""
    counts = entries.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_requested"),
        F.count_if(F.col("gate_open") & F.col("has_bars")).alias("_saved"),
        F.count_if(F.col("gate_open") & ~F.col("has_bars")).alias("_skipped"),
    )
    firsts = page_one.select("run_id", F.lit(True).alias("_p1"))
    out = runs_gated.join(firsts, "run_id", "left").join(counts, "run_id", "left")

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("int")

    return out.select(
        "run_id",
        "run_date",
        "gate_open",
        F.coalesce("_p1", F.lit(False)).alias("has_page1"),
        n("_requested").alias("requested"),
        n("_saved").alias("saved"),
        n("_skipped").alias("skipped"),
    )


def saved_ticker_days(entries: DataFrame) -> DataFrame:
    """Distinct (ticker, run date) that an ingest saves."""
    return (
        entries.where(F.col("gate_open") & F.col("has_bars"))
        .select(F.col("cod").alias("codigo_acao"), "run_date")
        .distinct()
    )


def path_manifest(saved: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """The raw file each saved ticker-day should produce, in both layouts."""
    return saved.select(
        "codigo_acao",
        "run_date",
        raw_path(bucket, F.col("codigo_acao"), F.col("run_date")).alias("path"),
        raw_path(bucket, F.col("codigo_acao"), F.col("run_date"), keyed=True).alias("keyed_path"),
    )


def present_ticker_days(raw: DataFrame) -> DataFrame:
    """Distinct raw file paths reduced to the ticker-day they name."""
    paths = raw.select("file_path").distinct().withColumn("_d", decode_path(F.col("file_path")))
    named = paths.select(
        "file_path",
        path_ticker(F.col("_d")).alias("codigo_acao"),
        path_date(F.col("_d")).alias("run_date"),
    )
    return named.where((F.col("codigo_acao") != UNKNOWN_TICKER) & F.col("run_date").isNotNull())


def ranked_files(raw: DataFrame) -> DataFrame:
    """Every raw file with the ticker and day it names, and its ``place`` among the
    files of that ticker-day: 1 for the last written (of several, the first path).

    A file outside the ticker folders may be named after its ticker, as
    ``TICKER.parquet`` or ``TICKER-YYYYMMDD.parquet``. A file that names no ticker
    or no real date has no place.
    """
    files = raw.groupBy("file_path").agg(F.max("written_at").alias("last_written")).withColumn("_d", decode_path(F.col("file_path")))
    name = F.substring_index("_d", "/", -1)
    own = F.regexp_extract(name, r"^([A-Z]{4}[0-9]{1,2})(-[0-9]{8})?\.parquet\z", 1)
    ticker = F.when(path_ticker(F.col("_d")) != UNKNOWN_TICKER, path_ticker(F.col("_d"))).otherwise(F.nullif(own, F.lit("")))
    day = F.coalesce(path_date(F.col("_d")), F.try_to_date(F.regexp_extract(name, r"-([0-9]{8})\.parquet\z", 1), "yyyyMMdd"))
    named = files.select("file_path", "last_written", ticker.alias("codigo_acao"), day.alias("run_date"))
    order = Window.partitionBy("codigo_acao", "run_date").orderBy(F.desc("last_written"), "file_path")
    known = F.col("codigo_acao").isNotNull() & F.col("run_date").isNotNull()
    return named.withColumn("place", F.when(known, F.row_number().over(order)))


def manifest_reconcile(manifest: DataFrame, present: DataFrame) -> DataFrame:
    expected = manifest.select("codigo_acao", "run_date", F.lit(True).alias("_expected"))
    files = present.groupBy("codigo_acao", "run_date").agg(F.count_distinct("file_path").alias("_files"))
    both = expected.join(files, ["codigo_acao", "run_date"], "full_outer")
    status = (
        F.when(F.col("_expected").isNotNull() & F.col("_files").isNotNull(), "present")
        .when(F.col("_expected").isNotNull(), "missing")
        .otherwise("unexpected")
    )
    return both.select(
        "codigo_acao", "run_date", status.alias("status"), F.coalesce("_files", F.lit(0)).cast("bigint").alias("files")
    )


def ingest_bars(selected: DataFrame, feed: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Hourly feed rows of every selected ticker-day, repeats and revisions
    kept, with Datetime as exchange wall-clock time in milliseconds.

    ``selected`` holds distinct (codigo_acao, run_date). The join key is
    (symbol, trade date), so a hot symbol is spread over its days; adaptive
    execution broadcasts the selected side when it is small at run time.
    """
    bars = feed.where(F.col("interval") == "1h").select(
        "symbol",
        exchange_time(F.col("Datetime"), zone).alias("Datetime"),
        "Close",
        "High",
        "Low",
        "Open",
        "Volume",
    )
    bars = bars.withColumn("run_date", F.to_date("Datetime"))
    keys = selected.select("codigo_acao", "run_date", vendor_symbol(F.col("codigo_acao")).alias("symbol"))
    return keys.join(bars, ["symbol", "run_date"]).select(
        "codigo_acao", "run_date", "Datetime", "Close", "High", "Low", "Open", "Volume"
    )


def missing_days(runs: DataFrame, indexes: DataFrame, feed: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """(index, open date) pairs that no run of that index covered.

    The index list is a scalar subquery (a fixed, short list of published
    indexes), expanded on every open date.
    """
    codes = indexes.select(F.array_sort(F.collect_set("index_code"))).scalar()
    grid = sentinel_dates(feed, sentinel).select(F.explode(codes).alias("index_code"), "trade_date")
    covered = runs.select("index_code", run_date().alias("trade_date"))
    return grid.join(covered, ["index_code", "trade_date"], "left_anti")
