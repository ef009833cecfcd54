"""Mixing documents to target weights by iterative proportional fitting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregao.llm.near_duplicates import shingles
from pregao.llm.tables import stored, unused

MARGINS = ("source", "lang", "topic")


def _measured(texts: pa.Array) -> pa.Array:
    """Words of each text, and a topic: the sides of three random planes on
    which its distinct words lie."""
    sizes, topics = [], []
    for x in texts:
        text = x.as_py() or ""
        sizes.append(len(text.encode("utf-8", "surrogatepass").split()))
        words = shingles(text, 1)
        sides = [int(2 * int(((words >> np.uint64(i)) & np.uint64(1)).sum()) > len(words)) for i in (7, 23, 41)]
        topics.append(f"t{sides[0] + 2 * sides[1] + 4 * sides[2]}")
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(topics, pa.string())], ["tokens", "topic"])


def raked(cells: DataFrame, evenness: float = 0.3, rounds: int = 8, within: float = 0.01) -> DataFrame:
    """Add ``factor`` to ``cells`` (``source, lang, topic, tokens``): how much
    each cell's tokens weigh so that all margins meet their targets.

    A value's target is its share of the tokens to the power 1 - ``evenness``,
    scaled to a sum of 1: 0 keeps the shares, 1 makes all values equal. Weights
    are fitted to one margin after the other until none is off by more than
    ``within``, or ``rounds`` are over. Cells may be many, so all of it is done
    by Spark.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    fitted = cells.withColumn("weight", F.col("tokens") / F.lit(float(total)))
    for m in MARGINS:
        shares = cells.groupBy(m).agg((F.sum("tokens") / F.lit(float(total))).alias("share")).filter("share > 0")
        scale = shares.agg(F.sum(F.pow("share", F.lit(1 - evenness)))).first()[0] or 1.0
        target = shares.select(F.col(m).alias("value"), (F.pow("share", F.lit(1 - evenness)) / scale).alias(f"{m}_target"))
        fitted = fitted.join(target, F.col(m).eqNullSafe(F.col("value")), "left").drop("value")
    fitted = stored(fitted, "cells")
    for _ in range(rounds):
        off = F.lit(0.0)
        for m in MARGINS:
            fit = F.try_divide(f"{m}_target", F.sum("weight").over(Window.partitionBy(m)))
            fitted = fitted.withColumn("_fit", F.coalesce(fit, F.lit(1.0)))
            fitted = fitted.withColumn("weight", F.col("weight") * F.col("_fit")).withColumn(f"_{m}", F.abs(F.col("_fit") - 1))
            off = F.greatest(off, F.col(f"_{m}"))
        fitted = stored(fitted.withColumn("_off", off), "cells")
        if (fitted.agg(F.max("_off")).first()[0] or 0.0) <= within:
            break
    return fitted.select(*MARGINS, "tokens", F.coalesce(F.try_divide("weight", F.col("tokens") / F.lit(float(total))), F.lit(1.0)).alias("factor"))


def mixed(docs: DataFrame, keep: list[str] | None = None, evenness: float = 0.3, full: float = 0.9, seed: int = 11) -> tuple[DataFrame, str]:
    """The columns ``keep`` of ``docs`` (all by default) with a struct, and the
    struct's name: ``source, lang, topic, tokens, factor, probability, kept,
    copies``.

    ``copies`` tells how often to take a document, on average in proportion to
    its raked factor, so that the sample meets the targets. The factor below
    which a share ``full`` of the tokens lies stands for one copy, so a few rare
    cells cannot thin out the rest: their documents are repeated instead.
    ``probability`` is the chance of at least one copy. A document's draw depends on its ``doc_id`` and ``seed``
    alone, so repeated rows share their fate. Null sources and languages are
    values of their own; texts without words are kept.
    """
    name = unused(docs, "mix")
    measure = F.arrow_udf(_measured, "tokens long, topic string")
    rows = docs.withColumn(name, measure("text"))
    for m in ("source", "lang"):
        rows = rows.withColumn(name, F.col(name).withField(m, F.col(m).cast("string") if m in docs.columns else F.lit(None).cast("string")))
    rows = rows.withColumn(name, F.col(name).withField("draw", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))))
    rows = stored(rows.select(*(docs.columns if keep is None else keep), name), "mix")

    cells = rows.select(f"{name}.*").groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))
    factors = stored(raked(cells, evenness), "factors")
    certain = factors.filter("tokens > 0").agg(F.percentile("factor", full, F.col("tokens"))).first()[0] or 1.0
    cell = unused(rows, "cell")
    same = [F.col(name)[m].eqNullSafe(F.col(cell)[m]) for m in MARGINS]
    joined = rows.join(factors.select(F.struct("*").alias(cell)), same, "left")
    times = F.when(F.col(name)["tokens"] == 0, 1.0).otherwise(F.col(cell)["factor"] / certain)
    copies = (F.floor(times) + (F.col(name)["draw"] < times - F.floor(times)).cast("long")).cast("int")
    result = F.col(name).withField("factor", F.col(cell)["factor"]).withField("probability", F.least(F.lit(1.0), times))
    result = result.withField("kept", copies > 0).withField("copies", copies)
    return joined.withColumn(name, result).drop(cell), name


def sampled(docs: DataFrame, evenness: float = 0.3) -> DataFrame:
    """The sampled documents, each as often as it is to be taken, with the
    columns of ``docs``."""
    rows, name = mixed(docs, evenness=evenness)
    return rows.withColumn(name, F.explode(F.array_repeat(F.lit(0), F.col(name)["copies"]))).select(*docs.columns)
