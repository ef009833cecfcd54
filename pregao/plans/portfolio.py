"""Portfolio jobs over landed page fetches, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from pregao.functions.symbols import vendor_symbol
from pregao.functions.timefns import EXCHANGE_ZONE, local_date
from pregao.operators import feed as feed_ops
from pregao.operators import ingest as ingest_ops
from pregao.operators import portfolio as ops
from pregao.session import materialize, work_dir
from pregao.sources.lake import write_partitioned
from pregao.sources.portfolio_json import counted_pages
from pregao.sources.tables import read_table

MAIN_INDEX = "IQBV"


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "portfolio_pages")


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted_pages(_pages(spark, data_dir))


def portfolio_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request parameters of every page of every collection."""
    return ops.page_requests(_pages(spark, data_dir), read_table(spark, data_dir, "market_indexes"))


def page_fetch_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every landed page under the five-attempt rule."""
    return ops.fetch_outcome(_pages(spark, data_dir))


def portfolio_json_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed fields of every HTTP 200 page body.

    Bodies that do not parse are written, with their fetch_id, to a quarantine
    folder under ``out_dir``.
    """
    root = out_dir or work_dir(spark, "page-quarantine")
    scanned = ops.json_scan(_pages(spark, data_dir))
    invalid = _pages(spark, data_dir).join(scanned.where(~F.col("valid")).select("fetch_id"), "fetch_id", "left_semi")
    invalid.write.mode("overwrite").parquet(f"{root}/invalid_bodies")
    return scanned


def portfolio_pages_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constituents of all counted pages of all collections, repeats kept."""
    return ops.flatten(_counted(spark, data_dir))


def snapshot_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 1 header date of every collection, parsed and flagged."""
    return ops.date_parse(_counted(spark, data_dir))


def snapshot_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later pages whose header date differs from page 1's."""
    return ops.date_conflicts(_counted(spark, data_dir))


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages landed, pages missing and row counts per collection."""
    return ops.completeness(_pages(spark, data_dir), _counted(spark, data_dir))


def snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    return ops.snapshot(pages, materialize(counted_pages(pages)))


def portfolio_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the dated constituent table of every full collection.

    Collections that are incomplete or badly dated are written to a report;
    accepted rows are written partitioned by index_code and data, a rewrite
    replacing only the index-dates it holds. Returns the stored table.
    """
    root = out_dir or work_dir(spark, "snapshot")
    pages = _pages(spark, data_dir)
    counted = materialize(counted_pages(pages))
    status = ops.snapshot_status(pages, counted)
    status.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{root}/rejected")
    rows = ops.snapshot(pages, counted, status)
    write_partitioned(rows, f"{root}/snapshot", ["index_code", "data"], mode="replace")
    stored = spark.read.schema(_snapshot_schema()).parquet(f"{root}/snapshot")
    return stored.select(
        "snapshot_id", "index_code", "page_number", "pos", *ops.CONSTITUENT_FIELDS, "data"
    )


def _snapshot_schema() -> StructType:
    return StructType(
        [
            StructField("snapshot_id", LongType()),
            StructField("page_number", IntegerType()),
            StructField("pos", IntegerType()),
        ]
        + [StructField(f, StringType()) for f in ops.CONSTITUENT_FIELDS]
        + [StructField("index_code", StringType()), StructField("data", DateType())]
    )


def index_weight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric weight and quantity per index, date and ticker.

    The counted pages (one row per page of a collection) feed several
    branches of the plan, so they are checkpointed once instead of parsing
    every body again in each branch.
    """
    pages = _pages(spark, data_dir)
    counted = materialize(counted_pages(pages))
    return ops.weight_history(ops.snapshot(pages, counted), counted)


def security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, class, current indexes and trading span of every ticker."""
    pages = _pages(spark, data_dir)
    counted = materialize(counted_pages(pages))
    rows = materialize(ops.snapshot(pages, counted))
    return ops.security_master(rows, counted, feed_ops.trading_spans(read_table(spark, data_dir, "bar_feed")))


def portfolio_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers entering and leaving each index between consecutive dates."""
    return ops.changes(index_weight_history(spark, data_dir))


def constituent_membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken membership spells of each ticker in each index."""
    return ops.membership_spells(index_weight_history(spark, data_dir))


def portfolio_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities times the day's closes, per index portfolio."""
    feed = read_table(spark, data_dir, "bar_feed")
    daily = feed_ops.daily_rollup(feed_ops.latest_hourly(feed))
    return ops.market_value(index_weight_history(spark, data_dir), daily)


def portfolio_constituent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated constituent with its hourly bars on the portfolio date."""
    rows = materialize(snapshot_rows(spark, data_dir))
    symbols = rows.select(vendor_symbol(F.col("cod")).alias("symbol")).distinct()
    near = feed_ops.within_days(read_table(spark, data_dir, "bar_feed"), *rows.agg(F.min("data"), F.max("data")).first())
    return ops.constituent_bars(rows, feed_ops.latest_hourly(near.join(symbols, "symbol", "left_semi")))


def constituent_bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each portfolio's tickers with hourly bars on its date."""
    pages = _pages(spark, data_dir)
    counted = materialize(counted_pages(pages))
    status = ops.snapshot_status(pages, counted)
    rows = ops.snapshot(pages, counted, status)
    days = ingest_ops.hourly_days(read_table(spark, data_dir, "bar_feed"))
    return ops.bar_coverage(status.where("accepted").select("snapshot_id", "index_code", "data"), rows, days)


def _held_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    members = materialize(index_weight_history(spark, data_dir))
    feed = read_table(spark, data_dir, "bar_feed")
    symbols = members.select(vendor_symbol(F.col("cod")).alias("symbol")).distinct()
    daily = feed_ops.daily_rollup(feed_ops.latest_hourly(feed.join(symbols, "symbol", "left_semi")))
    dates = feed.where(F.col("interval") == "1h").select(local_date(F.col("Datetime"), EXCHANGE_ZONE).alias("trade_date")).distinct()
    return ops.held_prices(members, daily.where("close IS NOT NULL"), materialize(dates))


def index_value_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every index's value and chained level, trade date by trade date."""
    return ops.value_series(_held_prices(spark, data_dir)).select(
        "index_code", "trade_date", "data", "constituents", "priced", "value", "prev_value", "level"
    )


def index_return_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each constituent moved its index on each trade date."""
    return ops.return_contributions(_held_prices(spark, data_dir))


def return_correlation_pairs(spark: SparkSession, data_dir: str, index_code: str = MAIN_INDEX) -> DataFrame:
    """Pairwise return correlation among the index's latest constituents."""
    history = materialize(index_weight_history(spark, data_dir).where(F.col("index_code") == index_code))
    last = history.select(F.max("data")).scalar()
    members = history.where(F.col("data") == last).select("cod")
    symbols = members.select(vendor_symbol(F.col("cod")).alias("symbol")).distinct()
    feed = read_table(spark, data_dir, "bar_feed").join(symbols, "symbol", "left_semi")
    returns = feed_ops.daily_returns(feed_ops.daily_rollup(feed_ops.latest_hourly(feed)))
    return ops.return_series_correlation(members, returns)


def portfolio_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five constituent fields of every counted page, unchanged."""
    return portfolio_pages_union(spark, data_dir).select(*ops.CONSTITUENT_FIELDS)
