"""Writers and readers of the lake's zones, and the SQL catalog over them."""

from __future__ import annotations

import os
import re
from contextlib import contextmanager
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pregao import schemas
from pregao.functions.paths import decode_path
from pregao.operators.refine import require_columns
from pregao.session import materialize
from pregao.sources import ticker_days
from pregao.sources.tables import table_path


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set one session setting for the enclosed block; the previous value (or
    its absence) is restored after."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def read_table_files(df: DataFrame) -> DataFrame:
    """The rows of ``df``, which reads many partitions of a catalog table, saved.

    Spark lists the files of such a table when the query runs, in up to 10,000 tasks
    of a few folders each, which take longer than the listing. They are listed
    here, in a few tasks per core.
    """
    spark = df.sparkSession
    with session_conf(spark, LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism)):
        return materialize(df)


def read_registered(spark: SparkSession, table: str, root: str) -> DataFrame:
    """Every row of ``table``, which shows the refined zone at ``root`` in the catalog.

    Folders that the catalog does not know are not read, as in any query on the table.
    """
    path = ticker_days.local_path(spark, root)
    if not path:
        return read_table_files(spark.table(table))

    def value(name: str) -> Column:
        text = decode_path(F.regexp_extract("partition", f"(?:^|/){name}=([^/]*)", 1))
        return F.when(text != ticker_days.NO_VALUE, text).alias(name)

    known = spark.sql(f"SHOW PARTITIONS {table}").select(*[value(p) for p in schemas.REFINED_PARTITIONS])
    return ticker_days.read_files(ticker_days.partition_files(known, path), schemas.REFINED_STORED).drop("file")


def write_partitioned(
    df: DataFrame,
    root: str,
    partitions: tuple[str, ...] | list[str],
    mode: str = "append",
    order: tuple[str, ...] = (),
    single: bool = False,
) -> None:
    """Write Parquet partitioned by ``partitions``, the rows of each file in ``order``.

    ``mode="append"`` adds files; ``mode="replace"`` rewrites exactly the
    partitions present in ``df`` (dynamic partition overwrite) and leaves all
    others alone. Rows are rebalanced on the partition keys first, so each
    directory gets one file while adaptive execution still splits a hot
    partition across tasks, unless ``single`` asks for one file whatever its size.
    There is at least one task per core: folders are many and small, so writing
    them is bound by files, not bytes, and adaptive coalescing (which packs tasks
    by bytes) is off for the duration of the write.

    New folders of single tickers on a local file system are written by
    ``ticker_days``; Spark's writer replaces those that exist.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    parts = list(partitions)
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(tasks, *parts) if single else rows.hint("rebalance", tasks, *parts)

    path = ticker_days.local_path(spark, root) if "codigo_acao" in parts else None
    with session_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        if path and mode == "replace" and os.path.isdir(path):
            keys = df.select(*[F.col(p).cast("string").alias(p) for p in parts]).distinct()
            stored = materialize(ticker_days.stored_partitions(keys, path)).toDF(*[f"_{p}" for p in parts])
            if not stored.isEmpty():
                same = [F.col(p).cast("string").eqNullSafe(F.col(f"_{p}")) for p in parts]
                _spark_write(dealt(df.join(stored, same, "left_semi")), root, parts, mode, order)
                df = df.join(stored, same, "left_anti")
        if path:
            ticker_days.append_files(dealt(df).sortWithinPartitions(*parts, *order), path, parts)
        else:
            _spark_write(dealt(df), root, parts, mode, order)


def _spark_write(dealt: DataFrame, root: str, parts: list[str], mode: str, order: tuple[str, ...]) -> None:
    writer = (dealt.sortWithinPartitions(*parts, *order) if order else dealt).write.partitionBy(*parts)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(root)


def write_refined(refined: DataFrame, root: str, mode: str = "append") -> None:
    """Store refined bars under ``ano/mes/dia/codigo_acao``.

    Append is the default, so re-running the same input doubles its rows;
    ``replace`` rewrites only the partitions the input touches.
    """
    cols = [f.name for f in schemas.REFINED.fields]
    write_partitioned(refined.select(*cols), root, schemas.REFINED_PARTITIONS, mode)


def read_zone(spark: SparkSession, root: str, schema: StructType, above: tuple[str, ...] | list[str] = ("ano", "mes", "dia")) -> DataFrame:
    """Read a partitioned folder whose innermost partitions are many.

    The folders of the partitions ``above`` them are named to the reader, which
    then lists them all in one Spark job. Given only ``root``, it would start
    a job, with a task per ticker, for every day.
    """
    reader = spark.read.schema(schema)
    if above:
        plain = re.sub(r"([\\*?{}\[\]])", r"\\\1", root.rstrip("/"))
        try:
            return reader.option("basePath", root).parquet("/".join([plain, *[f"{p}=*" for p in above]]))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
    return spark.read.schema(schema).parquet(root)


def read_refined(spark: SparkSession, root: str, whole: bool = False, within: Column | None = None) -> DataFrame:
    """Read the refined zone in the refined column order, ``ano`` as an integer.

    ``whole`` suits readers of all rows (see ``read_whole``), or of all partitions
    for whose values, as text, ``within`` holds.
    """
    df = read_whole(spark, root, schemas.REFINED_STORED, within=within) if whole else read_zone(spark, root, schemas.REFINED_STORED)
    return df.select(
        *schemas.REFINED_DATA_COLUMNS,
        "codigo_acao",
        F.col("ano").cast("int").alias("ano"),
        "mes",
        "dia",
    )


def read_whole(
    spark: SparkSession,
    root: str,
    schema: StructType,
    partitions: tuple[str, ...] | list[str] = schemas.REFINED_PARTITIONS,
    within: Column | None = None,
) -> DataFrame:
    """Every row of a zone with a folder per ticker-day, then the ``file`` it is in.

    Partition values come from each file's path, since Spark's discovery of
    partitions takes time with the square of their number. Filters on the result do
    not skip folders; ``within``, a condition on the partition columns, does.
    """
    within = F.lit(True) if within is None else within
    path = ticker_days.local_path(spark, root)
    if path and os.path.isdir(path):
        return ticker_days.read_files(ticker_days.zone_files(spark, path, list(partitions)).where(within), schema)
    plain = re.sub(r"([\\*?{}\[\]])", r"\\\1", root.rstrip("/"))
    reader = spark.read.schema(StructType([f for f in schema.fields if f.name not in partitions]))
    above = "/".join(f"{p}=*" for p in partitions[:-1])
    try:
        files = reader.option("recursiveFileLookup", True).parquet(f"{plain}/{above}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.read.schema(schema).parquet(root).select("*", F.col("_metadata.file_path").alias("file")).where(within)

    def value(name: str):
        # The folder's name is escaped, and the file's location encodes it again.
        text = decode_path(decode_path(F.regexp_extract(F.col("_metadata.file_path"), f"^.*/{name}=([^/]*)/", 1)))
        return F.when(text != ticker_days.NO_VALUE, text)

    columns = [value(c).alias(c) if c in partitions else F.col(c) for c in schema.names]
    return files.select(*columns, F.col("_metadata.file_path").alias("file")).where(within)


def read_with_schema(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(root)


def create_refined_table(
    spark: SparkSession, table: str, root: str, partitions: tuple[str, ...] = schemas.REFINED_PARTITIONS
) -> None:
    """Create the external table of ``register_refined_table`` if it does not
    exist, without looking for its partitions."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.REFINED_STORED.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS default.{table} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(partitions)}) LOCATION '{root}'"
    )


def register_refined_table(
    spark: SparkSession, table: str, root: str, partitions: tuple[str, ...] = schemas.REFINED_PARTITIONS
) -> str:
    """Expose a refined zone as an external table in the ``default`` database.

    The seven data columns come first, then ``ano``, ``mes``, ``dia`` and
    ``codigo_acao`` as string partition columns, so partition values keep their
    leading zeros. Partitions already on disk are recovered at once (a
    location not written yet holds none); call ``add_partitions`` or
    ``recover_partitions`` after later writes.
    """
    create_refined_table(spark, table, root, partitions)
    try:
        recover_partitions(spark, table)
    except Exception as err:
        if "does not exist" not in str(err):
            raise
    return f"default.{table}"


def recover_partitions(spark: SparkSession, table: str) -> None:
    name = table if "." in table else f"default.{table}"
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def add_partitions(spark: SparkSession, table: str, written: DataFrame, at_once: int = 500) -> None:
    """Make the partitions named in ``written`` (one row each, partition columns
    only) known to the catalog; folders of other partitions are not looked at."""
    name = table if "." in table else f"default.{table}"

    def literal(value: str | None) -> str:
        return "null" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    found = written.toLocalIterator()
    while specs := [
        "PARTITION (" + ", ".join(f"{c} = {literal(v)}" for c, v in row.asDict().items()) + ")" for row in islice(found, at_once)
    ]:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs)}")
    spark.catalog.refreshTable(name)


@contextmanager
def double_quoted_identifiers(spark: SparkSession):
    """Let SQL text quote identifiers with double quotes, as in
    ``SELECT * FROM "default"."t"``; the previous setting is restored after."""
    with session_conf(spark, "spark.sql.ansi.doubleQuotedIdentifiers", "true"):
        yield


def catalog_sql(spark: SparkSession, statement: str) -> DataFrame:
    """Run one SQL statement that quotes identifiers with double quotes."""
    with double_quoted_identifiers(spark):
        return spark.sql(statement)


def export_csv(df: DataFrame, location: str) -> None:
    """Save a result as CSV files with a header line.

    Nulls are empty fields; wall-clock times are written as
    ``yyyy-MM-dd HH:mm:ss`` with a fraction only when it is not zero.
    """
    out = df.select(
        *[
            F.col(f.name).cast("string").alias(f.name)
            if f.dataType.typeName() in ("timestamp_ntz", "timestamp")
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    out.write.mode("errorifexists").option("header", True).csv(location)


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(location)


#: Values that no bar holds, by type: Spark gives them for a column that a file lacks.
_ABSENT = {
    "double": "CAST('-1.7976931348623157E308' AS DOUBLE)",
    "float": "CAST('-3.4028235E38' AS FLOAT)",
    "bigint": "CAST('-9223372036854775808' AS BIGINT)",
    "int": "CAST('-2147483648' AS INT)",
    "timestamp": "CAST('0001-01-01 00:00:00' AS TIMESTAMP)",
    "timestamp_ntz": "CAST('0001-01-01 00:00:00' AS TIMESTAMP_NTZ)",
}


def read_checked(
    spark: SparkSession, path: str, schema: StructType, required: tuple[str, ...] = schemas.RAW_REQUIRED_COLUMNS, **options
) -> DataFrame:
    """Read Parquet files with a declared schema, and fail on the first row of a
    file that lacks a ``required`` column instead of reading nulls.

    Every file is tested where it is read, so no footers are opened beforehand.
    """
    absent = {f.name: _ABSENT[f.dataType.simpleString()] for f in schema.fields if f.name in required}
    marked = [StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": absent[f.name]} if f.name in absent else {}) for f in schema.fields]
    rows = spark.read.options(**options).schema(StructType(marked)).parquet(path)
    lacking = F.coalesce(*[F.when(F.col(c) == F.expr(value), F.lit(c)) for c, value in absent.items()])
    message = F.concat(F.lit("a raw file lacks the required column "), lacking, F.lit(": "), F.col("_metadata.file_path"))
    kept = rows.where(lacking.isNull() | F.raise_error(message).cast("boolean"))
    return kept.select(*[F.col(f.name).alias(f.name, metadata={}) for f in schema.fields], F.col("_metadata"))


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed table of raw-zone bars; a file without one of the bar columns
    fails the job."""
    return read_checked(spark, table_path(data_dir, "raw_bars"), schemas.RAW_BARS).drop("_metadata")


def read_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Read every raw Parquet file under ``root`` at any depth, in either
    folder layout, keeping each row's file location as ``file_path``; a zone
    with no files yet reads as no rows.

    The types are those of the first file found. If that one lacks a required
    column, the call fails; any other such file fails when it is read.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
    try:
        found = spark.read.options(**options).parquet(root).schema
    except Exception as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schemas.RAW_BARS)
        raise
    require_columns(found.names, schemas.RAW_REQUIRED_COLUMNS)
    rows = read_checked(spark, root, StructType([f for f in found.fields if f.name in schemas.RAW_BAR.names]), **options)
    return rows.select(
        F.col("_metadata.file_path").alias("file_path"),
        *[
            (F.col(f.name) if f.name in found.names else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schemas.RAW_BAR.fields
        ],
        F.col("_metadata.file_modification_time").alias("written_at"),
    )
