"""The landed tables of the lake, one Parquet dataset each."""

from pyspark.sql import DataFrame, SparkSession

from pregao import schemas

TABLE_SCHEMAS = {
    "market_indexes": schemas.MARKET_INDEXES,
    "ingest_runs": schemas.INGEST_RUNS,
    "portfolio_pages": schemas.PORTFOLIO_PAGES,
    "bar_feed": schemas.BAR_FEED,
    "raw_bars": schemas.RAW_BARS,
    "object_events": schemas.OBJECT_EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
