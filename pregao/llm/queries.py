"""The corpus operators over whole tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm import (
    credentials,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    private_data,
    pseudo_likelihood,
    quality,
    quality_scores,
    repeats,
    token_files,
    whitening,
)
from pregao.llm.encoding import vocabulary
from pregao.llm.tables import corpus
from pregao.session import work_dir


def pieces_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sequences of at most 1024 tokens."""
    return packing.packed_documents(corpus(spark, data_dir), vocabulary("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and index them from the files."""
    folder = work_dir(spark, "tokens")
    return token_files.read_token_files(
        token_files.write_token_files(corpus(spark, data_dir), folder, vocabulary("word_bpe_49k.json"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, vocabulary fit and verdict of every document."""
    rows, name = quality.judged(corpus(spark, data_dir), pieces_model(), ["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    more = ["n_tokens", "chars_per_token", "byte_share", "entropy"]
    return rows.select("doc_id", *[F.col(name)[c].alias(c) for c in counts + more])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.duplicate_groups(corpus(spark, data_dir), 3, 85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return repeats.digests(repeats.without_repeats(corpus(spark, data_dir)))


def _span_columns(spans: str, base: tuple[str, ...]) -> list:
    """Counts per kind of ``base``, a digest of those spans, and all spans."""

    def joined(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in base]
    own = F.filter(spans, lambda s: s["kind"].isin(*base))
    return [*counts, F.sha2(joined(own), 256).alias("base_sha256"), joined(F.col(spans)).alias("spans")]


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    found, name = private_data.with_spans(corpus(spark, data_dir), ["doc_id"])
    return found.select("doc_id", *_span_columns(name, private_data.BASE))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return credentials.secret_spans(corpus(spark, data_dir)).select("doc_id", *_span_columns("spans", credentials.BASE))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return neighbours.nearest(corpus(spark, data_dir, "embeddings"))


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of the corpus predicts each document's words."""
    docs = corpus(spark, data_dir)
    return pseudo_likelihood.scored(docs, pseudo_likelihood.fit(docs))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's sampling probability, and how often it is taken."""
    rows, name = mixing.mixed(corpus(spark, data_dir), ["doc_id"])
    return rows.select("doc_id", *[F.col(name)[c].alias(c) for c in ("source", "lang", "topic", "tokens", "factor", "probability", "kept", "copies")])


def quality_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from texts labelled as good. Every fifth
    document by its id's checksum is held out: its label is not used."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    good = corpus(spark, data_dir, "labels").filter((F.col("quality") == 1) & (checksum != 0))
    rows, name = quality_scores.scored(corpus(spark, data_dir), good, ["doc_id"])
    return rows.select(
        "doc_id", (checksum == 0).alias("held_out"), F.col(name).alias("score"), (F.col(name) >= 0.3).cast("int").alias("predicted")
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the four main directions, one row per direction."""
    vectors = corpus(spark, data_dir, "embeddings")
    rows, name = whitening.whitened(vectors, whitening.fit(vectors))
    white = F.col(name)
    values = F.posexplode(F.arrays_zip(white["whitened"].alias("whitened"), white["explained"].alias("explained")))
    return rows.select("vec_id", white.alias("white"), values.alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "white.n",
        F.col("white.deviation").try_cast("long").alias("deviation"),
        "value.whitened",
        "value.explained",
        "white.identity_error",
    )
