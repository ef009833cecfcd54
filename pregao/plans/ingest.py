"""Daily-ingest jobs, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from pregao.operators import ingest as ops
from pregao.operators import portfolio as portfolio_ops
from pregao.operators.feed import within_days
from pregao.session import materialize, work_dir
from pregao.sources.lake import raw_bars, read_whole, write_partitioned
from pregao.sources.tables import read_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_runs")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_feed")


def run_business_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business date, run date and feed day bounds of every run."""
    return ops.business_dates(_runs(spark, data_dir))


def market_close_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate state of every run date, by the sentinel's daily bar."""
    return ops.gate(_runs(spark, data_dir), _feed(spark, data_dir))


def market_close_gate_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's gate as the feed looked when the run fired."""
    return ops.gate_asof(_runs(spark, data_dir), _feed(spark, data_dir))


def gate_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose gate differs between the date-only test and the strict test
    as of the firing time: evidence for tuning when the ingest fires."""
    runs, feed = _runs(spark, data_dir), _feed(spark, data_dir)
    by_date = ops.runs_with_gate(runs, feed).select("run_id", F.col("gate_open").alias("gate_by_date"))
    as_of = ops.gate_asof(runs, feed).select(
        "run_id", "run_date", "latest_sentinel_date", F.col("gate_open").alias("gate_as_of")
    )
    return (
        as_of.join(by_date, "run_id")
        .where(F.col("gate_by_date") != F.col("gate_as_of"))
        .select("run_id", "run_date", "latest_sentinel_date", "gate_by_date", "gate_as_of")
    )


def _page_one(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_ops.run_page_one(read_table(spark, data_dir, "portfolio_pages"))


def run_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected tickers of every run, in feed order, cut to its limit."""
    return portfolio_ops.run_universe(_runs(spark, data_dir), _page_one(spark, data_dir))


def universe_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every constituent of each run's page 1, in feed order with its
    ordinal, repeats kept and no limit applied."""
    page_one = _page_one(spark, data_dir)
    return page_one.select("run_id", F.posexplode("results").alias("ordinal", "_r")).select(
        "run_id", F.col("ordinal").cast("int").alias("ordinal"), F.col("_r.cod").alias("cod")
    )


def _near(feed: DataFrame, days: DataFrame) -> DataFrame:
    """The feed cut to the range of the run dates in ``days``, so that the scan
    skips all other months."""
    return within_days(feed, *days.agg(F.min("run_date"), F.max("run_date")).first())


def _entries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    runs, feed = _runs(spark, data_dir), _feed(spark, data_dir)
    gated = ops.runs_with_gate(runs, feed)
    page_one = _page_one(spark, data_dir)
    universe = portfolio_ops.run_universe(runs, page_one)
    wanted = materialize(ops.wanted_days(gated, universe))
    entries = ops.selected_entries(gated, universe, ops.hourly_days(_near(feed, wanted), wanted))
    return gated, page_one, entries


def tickers_without_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected tickers of open-gate runs with no hourly bar on the run date."""
    return ops.tickers_without_bars(_entries(spark, data_dir)[2])


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate state and requested, saved and skipped counts of every run."""
    gated, page_one, entries = _entries(spark, data_dir)
    return ops.ingest_report(gated, page_one, entries)


def raw_path_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-zone file each saved ticker-day should produce."""
    return ops.path_manifest(ops.saved_ticker_days(_entries(spark, data_dir)[2]))


def raw_manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected raw files of the ingest against the files present."""
    present = ops.present_ticker_days(read_table(spark, data_dir, "raw_bars"))
    return ops.manifest_reconcile(raw_path_manifest(spark, data_dir), present)


def missing_ingest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index-days the gate opens for but no run covered."""
    return ops.missing_days(
        _runs(spark, data_dir), read_table(spark, data_dir, "market_indexes"), _feed(spark, data_dir)
    )


LANDED_KEYS = ["codigo_acao", "ano", "mes", "dia"]
# What the ingest stores per ticker-day file; the ticker and date are folders.
LANDED_BAR = StructType(
    [
        StructField("Datetime", TimestampNTZType()),
        StructField("Close", DoubleType()),
        StructField("High", DoubleType()),
        StructField("Low", DoubleType()),
        StructField("Open", DoubleType()),
        StructField("Volume", LongType()),
        StructField("codigo_acao", StringType()),
        StructField("ano", StringType()),
        StructField("mes", StringType()),
        StructField("dia", StringType()),
    ]
)


def write_landed(bars: DataFrame, root: str) -> None:
    """Write raw bars (``codigo_acao, run_date`` and the bar columns) as one file
    per ticker-day, replacing earlier files of the same ticker-days."""
    landed = bars.select("Datetime", "Close", "High", "Low", "Open", "Volume", *_day_folders())
    write_partitioned(landed, root, LANDED_KEYS, mode="replace", single=True)


def _day_folders() -> list:
    day = F.col("run_date")
    return [F.col("codigo_acao"), *[F.date_format(day, p).alias(c) for c, p in (("ano", "yyyy"), ("mes", "MM"), ("dia", "dd"))]]


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Raw bars as ``write_landed`` took them."""
    run_day = F.make_date(F.col("ano").cast("int"), F.col("mes").cast("int"), F.col("dia").cast("int"))
    return read_whole(spark, root, LANDED_BAR, LANDED_KEYS).select(
        "codigo_acao", run_day.alias("run_date"), "Datetime", "Close", "High", "Low", "Open", "Volume"
    )


def land_bars(spark: SparkSession, data_dir: str, root: str, report_root: str) -> DataFrame:
    """Land the bars of ``daily_ingest`` under ``root`` and its report under
    ``report_root``. Returns the ticker-days landed, as the raw zone names them."""
    gated, page_one, entries = _entries(spark, data_dir)
    ops.ingest_report(gated, page_one, entries).write.mode("overwrite").parquet(report_root)
    saved = materialize(ops.saved_ticker_days(entries))
    write_landed(ops.ingest_bars(saved, _near(_feed(spark, data_dir), saved)), root)
    return saved.select(*_day_folders())


def daily_ingest(spark: SparkSession, data_dir: str, raw_root: str | None = None, report_root: str | None = None) -> DataFrame:
    """Land the hourly bars of every open-gate run's tickers in the raw zone.

    Each saved ticker-day becomes one file under
    ``codigo_acao=/ano=/mes=/dia=``, replacing an earlier file of the same
    ticker-day; no index column is written. The per-run report is written
    beside it. Returns the landed bars read back from the raw zone.
    """
    root = raw_root or work_dir(spark, "raw")
    land_bars(spark, data_dir, root, report_root or f"{root}_report")
    return read_landed(spark, root)


def raw_zone_consolidation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The raw zone in one layout with one file per ticker-day.

    Of a ticker-day's files, in any layout or bucket, the last written stays
    whole. Files replaced by it, and files that name no ticker or no day, are
    listed beside the new zone. Returns the bars of the new zone.
    """
    root = target or work_dir(spark, "raw")
    raw = raw_bars(spark, data_dir)
    files = materialize(ops.ranked_files(raw))
    files.where("place > 1").write.parquet(f"{root}_replaced")
    files.where("place IS NULL").write.parquet(f"{root}_unnamed")
    write_landed(raw.join(files.where("place = 1"), "file_path"), root)
    return read_landed(spark, root)
