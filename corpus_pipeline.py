"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept. Between stages the documents are written as Parquet
to the shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregao.llm import mixing, near_duplicates, packing, private_data, quality
from pregao.llm.encoding import vocabulary
from pregao.llm.queries import pieces_model
from pregao.llm.tables import corpus, stored


def use_small_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python 500 at a time: with batches of the usual
    size each task holds thousands of texts twice. The session keeps the setting,
    since a stage's result is only computed when it is written."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive or unlike prose of their language."""
    use_small_batches(spark)
    return quality.kept_documents(docs, pieces_model())


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of five-word shingles."""
    use_small_batches(spark)
    return near_duplicates.without_near_duplicates(docs)


def private_data_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    use_small_batches(spark)
    return private_data.masked(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample and repeat documents so that sources, languages and topics are more even."""
    use_small_batches(spark)
    return mixing.sampled(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in sequences of at most 1024 tokens."""
    use_small_batches(spark)
    return packing.packed_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("private_data_masking", private_data_masking),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
