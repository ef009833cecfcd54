"""Jobs over the landed vendor bar feed, each a function of (spark, data_dir).

``data_dir`` is the folder holding the landed tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pregao.operators import feed as ops
from pregao.session import work_dir
from pregao.sources.lake import write_partitioned
from pregao.sources.tables import read_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_feed")


def bar_feed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed in raw-bar shape with naive exchange wall-clock times."""
    return ops.normalize(_feed(spark, data_dir))


def bar_feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest revision of every bar, with copies and first fetch time."""
    return ops.latest(_feed(spark, data_dir))


def daily_ohlcv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily OHLCV bar per symbol and trade date from latest hourly bars."""
    return ops.daily_rollup(ops.latest_hourly(_feed(spark, data_dir)))


def weekly_ohlcv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Monday-to-Sunday OHLCV bar per symbol from the daily sessions."""
    return ops.weekly_rollup(daily_ohlcv_rollup(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close return of every symbol over its own sessions."""
    return ops.daily_returns(daily_ohlcv_rollup(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twenty-session sample volatility of daily returns."""
    return ops.rolling_volatility(daily_returns(spark, data_dir))


def moving_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twenty-session mean daily close."""
    return ops.moving_average_close(daily_returns(spark, data_dir))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best daily returns of every trade date."""
    return ops.top_movers(daily_returns(spark, data_dir))


def hourly_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly volume per symbol and session hour."""
    return ops.hourly_volume_profile(ops.latest_hourly(_feed(spark, data_dir)))


def latest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most recent daily-bar date."""
    return ops.latest_session(_feed(spark, data_dir))


def feed_symbol_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed symbols not written in canonical form, with row counts."""
    return ops.symbol_anomalies(_feed(spark, data_dir))


def late_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many feed rows landed over a day late, per trade date and interval."""
    return ops.late_bars(_feed(spark, data_dir))


def intraday_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-days whose hourly bars miss a session hour."""
    return ops.intraday_gaps(ops.latest_hourly(_feed(spark, data_dir)))


def bar_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars revised after first landing, with first and final values."""
    return ops.revision_audit(_feed(spark, data_dir))


def bar_validation_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the feed into a validated table and a quarantine table.

    One pass writes every row once, partitioned by ``status`` (``clean`` or
    ``quarantine``); the two tables are the two partition folders. Returns the
    quarantined rows with their reasons.
    """
    root = out_dir or work_dir(spark, "validation")
    checked = ops.validate(_feed(spark, data_dir))
    status = F.when(F.size("reasons") == 0, "clean").otherwise("quarantine")
    checked = checked.withColumn("status", status)
    checked.write.mode("overwrite").partitionBy("status").parquet(root)
    quarantine = spark.read.schema(checked.schema).parquet(root).where("status = 'quarantine'")
    return quarantine.select("symbol", "interval", "Datetime", "fetched_at", "reasons")


def daily_bar_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor daily bars against the daily rollup of its hourly bars."""
    return ops.daily_bar_reconcile(_feed(spark, data_dir))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar of sessions, weekends and holidays derived from the feed."""
    return ops.trading_calendar(_feed(spark, data_dir))


def sentinel_publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the sentinel's daily bar first landed, per trade date."""
    return ops.sentinel_publication_delay(_feed(spark, data_dir))


def approx_distinct_symbols_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hourly symbols per trade date."""
    return ops.approx_distinct_symbols_daily(_feed(spark, data_dir))


def volume_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hourly-volume percentiles per symbol."""
    return ops.volume_quantiles(ops.latest(_feed(spark, data_dir).where(F.col("interval") == "1h")))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols holding at least 1% of feed rows."""
    return ops.heavy_symbols(_feed(spark, data_dir))


def curated_bar_history(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One trusted bar per ticker and period, written by interval and year. Rows
    set aside are written, with their reasons, to a quarantine table beside it."""
    root = out_root or work_dir(spark, "curated")
    bars, aside = ops.curated_bars(_feed(spark, data_dir))
    aside.write.mode("overwrite").parquet(f"{root}/quarantine")
    write_partitioned(bars.withColumn("year", F.year("bar_time")), f"{root}/bars", ["interval", "year"], mode="replace")
    stored = StructType([*[f for f in bars.schema.fields if f.name != "interval"], bars.schema["interval"], StructField("year", IntegerType())])
    return spark.read.schema(stored).parquet(f"{root}/bars").select(*bars.columns)
