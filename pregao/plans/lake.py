"""Raw-zone to refined-zone jobs and the SQL catalog over the refined zone,
each a function of (spark, data_dir).

The raw zone is read as the ``raw_bars`` table: one row per bar per raw file,
with the file's location. Jobs that write take an output root; without one
they write to a fresh folder under the session's shared checkpoint folder and
return a reading of what they wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao import schemas
from pregao.functions.paths import UNKNOWN_TICKER, below_root, decode_path, path_ticker
from pregao.functions.symbols import FEED_SUFFIX, ticker_of_symbol
from pregao.operators import events as event_ops
from pregao.operators import feed as feed_ops
from pregao.operators import refine as ops
from pregao.plans.ingest import LANDED_BAR, LANDED_KEYS, land_bars
from pregao.session import unique_table_name, work_dir
from pregao.sources.lake import (
    LISTING_TASKS,
    add_partitions,
    catalog_sql,
    create_refined_table,
    export_csv,
    raw_bars,
    read_csv,
    read_raw_zone,
    read_refined,
    read_table_files,
    register_refined_table,
    session_conf,
    write_refined,
)
from pregao.sources.tables import read_table
from pregao.streaming.merge import in_partitions, touched_rows

# The ticker-day looked up by default: present in the raw zone at every scale.
LOOKUP = ("ELBL3", "2025", "03", "05")
RERUN_CUTOFF = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)
BACKFILL_RANGE = (_dt.date(2025, 1, 1), _dt.date(2025, 3, 31))

# The ticker-day lookup, with identifiers quoted in double quotes.
LOOKUP_SQL = """
SELECT codigo_acao, data_fechamento, fechamento, variacao_diaria
FROM "default"."{table}"
WHERE codigo_acao = '{ticker}' AND ano = '{ano}' AND mes = '{mes}' AND dia = '{dia}'
ORDER BY data_fechamento, fechamento NULLS FIRST, variacao_diaria NULLS FIRST
LIMIT 10
"""

PREVIEW_SQL = 'SELECT * FROM "default"."{table}" LIMIT 10'

PARTITION_ROWS_SQL = """
SELECT ano, mes, dia, codigo_acao, count(*) AS rows
FROM "default"."{table}"
GROUP BY ano, mes, dia, codigo_acao
"""


def refined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined rows of the whole raw zone, without writing them."""
    return ops.refine(raw_bars(spark, data_dir))


def refine_raw_zone(spark: SparkSession, data_dir: str, refined_root: str | None = None, mode: str = "append") -> DataFrame:
    """Refine every raw bar and write the refined zone partitioned by
    ano, mes, dia and codigo_acao; returns the zone as written."""
    root = refined_root or work_dir(spark, "refined")
    write_refined(ops.refine(raw_bars(spark, data_dir)), root, mode)
    return read_refined(spark, root, whole=True)


def raw_path_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket, refined root and ticker of every raw file path."""
    return ops.path_lineage(read_table(spark, data_dir, "raw_bars"))


def bar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total volume and mean open per bar timestamp across tickers."""
    return ops.bar_summary(refined_rows(spark, data_dir))


def bar_summary_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total volume and mean open per ticker and bar timestamp."""
    return ops.bar_summary(refined_rows(spark, data_dir), by_ticker=True).select(
        "codigo_acao", "data_fechamento", "volume_total_sumarizado", "preco_medio_abertura"
    )


def refined_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined bars stored more than once."""
    return ops.duplicate_audit(ops.refine(raw_bars(spark, data_dir), keep_source=True))


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw zone file by file."""
    return ops.file_inventory(read_table(spark, data_dir, "raw_bars"))


def ticker_day_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted mean close per ticker-day."""
    return ops.ticker_day_vwap(refined_rows(spark, data_dir))


def _registered(spark: SparkSession, data_dir: str) -> str:
    root = work_dir(spark, "refined")
    write_refined(ops.refine(raw_bars(spark, data_dir)), root)
    table = unique_table_name("ibov_cleaned")
    register_refined_table(spark, table, root)
    return table


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the refined zone as a catalog table; list its partitions with
    their row counts."""
    table = _registered(spark, data_dir)
    return read_table_files(catalog_sql(spark, PARTITION_ROWS_SQL.format(table=table)))


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows of the registered refined table.

    They are fetched at once, for which Spark reads files only until it has ten
    rows; as a step of a longer query it would open every file of the table.
    """
    found = catalog_sql(spark, PREVIEW_SQL.format(table=_registered(spark, data_dir)))
    with session_conf(spark, LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism)):
        return spark.createDataFrame(found.collect(), found.schema)


def lookup(spark: SparkSession, table: str, ticker: str, ano: str, mes: str, dia: str) -> DataFrame:
    """The ticker-day lookup through SQL over a registered refined table."""
    for value in (ticker, ano, mes, dia):
        if "'" in value:
            raise ValueError(f"lookup values may not contain quotes: {value!r}")
    statement = LOOKUP_SQL.format(table=table, ticker=ticker, ano=ano, mes=mes, dia=dia)
    return catalog_sql(spark, statement)


def refine_and_lookup(spark: SparkSession, data_dir: str, ticker_day: tuple[str, str, str, str] = LOOKUP) -> DataFrame:
    """Refine the raw zone, register it, and look up one ticker-day."""
    table = _registered(spark, data_dir)
    return lookup(spark, table, *ticker_day)


def query_result_export(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Save the ticker-day lookup as CSV with a header; return the saved files
    read back with their declared types."""
    target = location or work_dir(spark, "results")
    export_csv(refine_and_lookup(spark, data_dir), target)
    return read_csv(spark, target, schemas.CSV_LOOKUP)


def refined_rerun_replace(spark: SparkSession, data_dir: str, cutoff: _dt.datetime = RERUN_CUTOFF) -> DataFrame:
    """Append the refined rows of files written before ``cutoff``, then
    refine the later files and replace every partition they touch."""
    root = work_dir(spark, "refined")
    raw = raw_bars(spark, data_dir)
    early = raw.where(F.col("written_at") < F.lit(cutoff))
    late = raw.where(F.col("written_at") >= F.lit(cutoff))
    write_refined(ops.refine(early), root, mode="append")
    write_refined(ops.refine(late), root, mode="replace")
    return read_refined(spark, root, whole=True)


def feed_to_refined_backfill(
    spark: SparkSession, data_dir: str, days: tuple[_dt.date, _dt.date] = BACKFILL_RANGE, refined_root: str | None = None
) -> DataFrame:
    """Rebuild refined partitions of a date range from the vendor feed's
    latest hourly bars, replacing those partitions only."""
    first, last = days
    root = refined_root or work_dir(spark, "refined")
    feed = read_table(spark, data_dir, "bar_feed")
    # A day more on either side covers every zone; the exact test follows below.
    near = [F.lit(_dt.datetime.combine(d, _dt.time(), _dt.timezone.utc)) for d in (first - _dt.timedelta(1), last + _dt.timedelta(2))]
    hourly = feed_ops.latest_hourly(feed.where(F.col("Datetime").between(*near)))
    bars = hourly.where(F.col("symbol").endswith(FEED_SUFFIX) & F.col("trade_date").between(F.lit(first), F.lit(last)))
    as_raw = bars.select(
        F.col("exchange_time").alias("Datetime"),
        "Close",
        "High",
        "Low",
        "Open",
        "Volume",
        ticker_of_symbol(F.col("symbol")).alias("codigo_acao"),
    )
    write_refined(ops.refine_tagged(as_raw), root, mode="replace")
    day = F.make_date(*[F.col(c).cast("int") for c in ("ano", "mes", "dia")])
    return read_refined(spark, root, whole=True, within=day.between(F.lit(first), F.lit(last)))


def object_event_paths(spark: SparkSession, data_dir: str, first_only: bool = False) -> DataFrame:
    """One file path per notification record."""
    return event_ops.event_paths(read_table(spark, data_dir, "object_events"), first_only)


def notification_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lag and repeated deliveries per UTC day."""
    return event_ops.notification_lag(read_table(spark, data_dir, "object_events"))


def notified_file_refine(spark: SparkSession, data_dir: str, refined_root: str | None = None) -> DataFrame:
    """Refine exactly the raw files named by notifications; notified paths
    with no raw file are listed beside the refined zone."""
    root = refined_root or work_dir(spark, "refined")
    notified = event_ops.notified_paths(read_table(spark, data_dir, "object_events"))
    matched, unmatched = event_ops.match_notified(raw_bars(spark, data_dir), notified)
    unmatched.write.mode("overwrite").parquet(f"{root}_unmatched")
    write_refined(ops.refine(matched), root)
    return read_refined(spark, root, whole=True)



def raw_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-zone hourly bars against the vendor's latest hourly bars."""
    raw = raw_bars(spark, data_dir)
    tagged = raw.withColumn("codigo_acao", path_ticker(decode_path(F.col("file_path"))))
    return feed_ops.raw_feed_reconcile(tagged, read_table(spark, data_dir, "bar_feed"))


def refined_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV per ticker-day of the refined table, for catalog users who
    want sessions rather than hourly bars."""
    return ops.refined_daily_bars(refined_rows(spark, data_dir).where(F.col("codigo_acao") != UNKNOWN_TICKER))


def columns_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars with every column name in lower case."""
    return ops.lowercase_columns(raw_bars(spark, data_dir))


def index_column_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars without the stored row-position column."""
    return ops.drop_index_column(columns_lowercase(spark, data_dir))


def columns_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars with time, open and volume under their refined names."""
    return ops.rename_columns(index_column_drop(spark, data_dir))


def ticker_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars tagged with the ticker their file path names."""
    return ops.tag_ticker(columns_rename(spark, data_dir))


def partition_lookup(spark: SparkSession, data_dir: str, ticker_day: tuple[str, str, str, str] = LOOKUP) -> DataFrame:
    """All refined rows of one ticker-day, read from the stored zone with the
    four partition values compared as strings, so the scan opens one folder."""
    root = work_dir(spark, "refined")
    write_refined(ops.refine(raw_bars(spark, data_dir)), root)
    parts = list(schemas.REFINED_PARTITIONS)
    ticker, *day = ticker_day
    named = spark.createDataFrame([(*day, ticker)], ", ".join(f"{p} string" for p in parts))
    return ops.partition_lookup(touched_rows(spark, root, schemas.REFINED_STORED, named, parts), *ticker_day)


def catalog_sql_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the registered refined table, read through SQL with
    double-quoted identifiers."""
    table = _registered(spark, data_dir)
    return read_table_files(catalog_sql(spark, 'SELECT * FROM "default"."{table}"'.format(table=table)))


def raw_zone_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the ingest's raw files, then read the raw zone back file by file
    with each row's location."""
    root = work_dir(spark, "raw")
    land_bars(spark, data_dir, root, f"{root}_report")
    return read_raw_zone(spark, root)


def bar_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed vendor feed read with its declared schema."""
    return read_table(spark, data_dir, "bar_feed")


def ingest_and_refine(spark: SparkSession, data_dir: str, lake_root: str | None = None, table: str | None = None) -> DataFrame:
    """The whole daily job: land the bars of every open run's tickers, refine the
    landed files and show them in the catalog.

    Below ``lake_root`` lie the raw zone, the refined zone and the report per run.
    A run reads only the raw files it landed, replaces only their refined
    partitions and adds only these to ``table``, so a day costs the same however
    large the lake has grown, and a repeated run changes nothing. Returns the
    refined rows of the ticker-days landed.
    """
    lake = lake_root or work_dir(spark, "lake")
    raw_root, refined_root = f"{lake}/raw/ibov", f"{lake}/refined/ibov_cleaned"
    landed = land_bars(spark, data_dir, raw_root, f"{lake}/ingest_report")
    bars = touched_rows(spark, raw_root, LANDED_BAR, landed, LANDED_KEYS, keep_file=True)
    bars = bars.withColumnRenamed("file", "file_path").drop(*LANDED_KEYS)
    # The ticker comes from the file's path, in which the folder's name is encoded again.
    write_refined(ops.refine(bars.withColumn("file_path", below_root(decode_path(F.col("file_path")), lake))), refined_root, mode="replace")
    table = table or unique_table_name("ibov_cleaned")
    create_refined_table(spark, table, refined_root)
    partitions = landed.select(*schemas.REFINED_PARTITIONS)
    add_partitions(spark, table, partitions)
    rows = read_table_files(in_partitions(spark.table(f"default.{table}"), partitions, list(schemas.REFINED_PARTITIONS)))
    return rows.select(*schemas.REFINED_DATA_COLUMNS, "codigo_acao", F.col("ano").cast("int").alias("ano"), "mes", "dia")
