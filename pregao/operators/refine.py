"""Raw zone to refined zone, and the audits that read either of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao import schemas
from pregao.functions.paths import (
    UNKNOWN_TICKER,
    decode_path,
    path_bucket,
    path_date,
    path_ticker,
    refined_root,
)
from pregao.functions.timefns import date_parts


class MissingColumnError(ValueError):
    """A raw input lacks a column the refine job needs."""


def require_columns(columns: list[str], names) -> None:
    present = {c.lower() for c in columns}
    missing = [n for n in names if n.lower() not in present]
    if missing:
        raise MissingColumnError(f"raw input lacks required columns: {', '.join(missing)}")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Every column name in lower case."""
    return df.toDF(*[c.lower() for c in df.columns])


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop the stored row-position column, if the input has one."""
    return df.drop("__index_level_0__")


# Raw names that change when refined: time, open and volume first, then the
# remaining prices as the refined table names them.
RENAMED = {"datetime": "data_fechamento", "open": "preco_abertura", "volume": "volume_dia"}
PROJECTED = {"close": "fechamento", "high": "maxima", "low": "minima"}


def rename_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(RENAMED)


def tag_ticker(df: DataFrame) -> DataFrame:
    """Add ``codigo_acao``, the ticker named by each row's file path."""
    return df.withColumn("codigo_acao", path_ticker(decode_path(F.col("file_path"))))


def project_refined(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The refined columns: prices renamed, the change close minus open
    (unrounded, null if either is null) and the partition keys of the bar's
    own time."""
    ts = F.col("data_fechamento")
    ano, mes, dia = date_parts(ts)
    cols = [
        ts,
        F.col("preco_abertura"),
        F.col("close").alias("fechamento"),
        F.col("high").alias("maxima"),
        F.col("low").alias("minima"),
        F.col("volume_dia"),
        (F.col("close") - F.col("preco_abertura")).alias("variacao_diaria"),
        F.col("codigo_acao"),
        ano.alias("ano"),
        mes.alias("mes"),
        dia.alias("dia"),
    ]
    return df.select(*cols, *(extra or []))


def refine(raw: DataFrame, keep_source: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Refine raw bars, one output row per input row.

    The steps are separate functions (lower-case names, drop the index
    column, rename, tag the ticker from ``file_path``, project), and Spark
    collapses them into one projection. Partition keys come from the bar's
    own time. Nothing is cleaned: repeats and nulls pass through. Columns named
    in ``extra`` are kept.
    """
    require_columns(raw.columns, ("file_path",) + schemas.RAW_REQUIRED_COLUMNS)
    steps = tag_ticker(rename_columns(drop_index_column(lowercase_columns(raw))))
    return project_refined(steps, extra=[*(["file_path"] if keep_source else []), *extra])


def refine_tagged(bars: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Refine bars that already carry their ticker in ``codigo_acao``."""
    return project_refined(rename_columns(drop_index_column(lowercase_columns(bars))), extra)


def path_lineage(raw: DataFrame) -> DataFrame:
    """Bucket, refined root and ticker of every distinct raw file path."""
    decoded = F.col("decoded_path")
    return (
        raw.select("file_path")
        .distinct()
        .withColumn("decoded_path", decode_path(F.col("file_path")))
        .select(
            "file_path",
            "decoded_path",
            path_bucket(decoded).alias("bucket"),
            refined_root(path_bucket(decoded)).alias("refined_root"),
            path_ticker(decoded).alias("ticker"),
        )
    )


def bar_summary(refined: DataFrame, by_ticker: bool = False) -> DataFrame:
    """Total volume and unweighted mean open per bar timestamp (and ticker)."""
    keys = ["codigo_acao", "data_fechamento"] if by_ticker else ["data_fechamento"]
    return refined.groupBy(*keys).agg(
        F.sum("volume_dia").alias("volume_total_sumarizado"),
        F.avg("preco_abertura").alias("preco_medio_abertura"),
    )


def duplicate_audit(refined_with_source: DataFrame) -> DataFrame:
    """Refined bars stored more than once per (ticker, time).

    ``identical`` compares every refined column, nulls equal to nulls: the
    group's least and greatest row are the same exactly when all rows are.
    """
    row = F.struct(*[F.col(f.name) for f in schemas.REFINED.fields])
    return (
        refined_with_source.groupBy("codigo_acao", "data_fechamento")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("file_path").alias("files"),
            F.min(row).alias("_lo"),
            F.max(row).alias("_hi"),
        )
        .where(F.col("rows") > 1)
        .select(
            "codigo_acao",
            "data_fechamento",
            "rows",
            "files",
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        )
    )


def file_inventory(raw: DataFrame) -> DataFrame:
    """One row per raw file: size, time range, days, index column and repeats.

    Rows are first folded per (file, bar time) with a map-side partial
    aggregate, which also yields the repeat count without a second distinct.
    """
    per_bar = raw.groupBy("file_path", "Datetime").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("__index_level_0__").alias("_indexed"),
        F.max("written_at").alias("_written_at"),
    )
    per_file = per_bar.groupBy("file_path").agg(
        F.sum("_n").alias("rows"),
        F.min("Datetime").alias("first_bar"),
        F.max("Datetime").alias("last_bar"),
        F.count_distinct(F.to_date("Datetime")).cast("int").alias("bar_days"),
        (F.sum("_indexed") == F.sum("_n")).alias("has_index"),
        F.max("_written_at").alias("written_at"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_bars"),
    )
    named = path_date(decode_path(F.col("file_path")))
    one_day = (F.col("bar_days") == 1) & (F.to_date("first_bar") == named)
    return per_file.select(
        "file_path",
        "rows",
        "first_bar",
        "last_bar",
        "bar_days",
        "has_index",
        "written_at",
        "repeated_bars",
        F.coalesce(one_day, F.lit(False)).alias("one_day"),
    )


def ticker_day_vwap(refined: DataFrame) -> DataFrame:
    """Volume-weighted average close per ticker-day over distinct refined rows."""
    cols = [f.name for f in schemas.REFINED.fields]
    rows = refined.select(*cols).distinct().where(F.col("codigo_acao") != UNKNOWN_TICKER)
    ok = F.col("fechamento").isNotNull() & F.col("volume_dia").isNotNull()
    agg = rows.groupBy("codigo_acao", "ano", "mes", "dia").agg(
        F.sum(F.when(ok, F.col("volume_dia"))).alias("volume"),
        F.sum(F.when(ok, F.col("fechamento") * F.col("volume_dia"))).alias("_pv"),
    )
    vwap = F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume"))
    return agg.select("codigo_acao", "ano", "mes", "dia", vwap.alias("vwap"), "volume")


def partition_lookup(refined: DataFrame, ticker: str, ano: str, mes: str, dia: str) -> DataFrame:
    """The ticker-day lookup over a refined table with string partition keys."""
    return (
        refined.where(
            (F.col("codigo_acao") == ticker)
            & (F.col("ano") == ano)
            & (F.col("mes") == mes)
            & (F.col("dia") == dia)
        )
        .select("codigo_acao", "data_fechamento", "fechamento", "variacao_diaria")
    )



def refined_daily_bars(refined: DataFrame) -> DataFrame:
    """One OHLCV bar per ticker-day of the refined table, from its rows as
    stored (repeats count in volume and bars).

    The open is that of the earliest bar and the close that of the latest;
    among rows at the same time a non-null value wins, then the larger one.
    High, low and volume ignore nulls.
    """
    ts = F.col("data_fechamento")
    first = F.struct(ts, F.col("preco_abertura").isNull(), F.col("preco_abertura") * -1)
    last = F.struct(ts, F.col("fechamento").isNotNull(), F.col("fechamento"))
    return refined.groupBy("codigo_acao", "ano", "mes", "dia").agg(
        F.min_by("preco_abertura", first).alias("abertura"),
        F.max("maxima").alias("maxima"),
        F.min("minima").alias("minima"),
        F.max_by("fechamento", last).alias("fechamento"),
        F.sum("volume_dia").alias("volume"),
        F.count(F.lit(1)).alias("barras"),
    )
