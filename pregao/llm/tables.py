"""Reading corpus tables, and storing what several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregao.session import work_dir
from pregao.sources.tables import table_path


def corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


#: Has Spark remove the shuffle files of a query when it ends. Otherwise they take
#: up disk until the driver happens to collect its garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that its steps
    run once and a lost executor loses none of them."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or the same with underscores after it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
