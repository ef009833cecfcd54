"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Documents with equal shingle sets are one class. Classes that share all minima
of a band are candidates; the packed low bits of their minima estimate how
similar they are, and pairs that may reach the threshold are compared exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.llm.components import connected
from pregao.llm.tables import stored, unused

#: 44 bands of 8 minima miss a pair of similarity 0.85 once in a million times,
#: one of 0.8 three times in ten thousand.
BANDS, ROWS = 44, 8
MINIMA = BANDS * ROWS
#: Low bits kept of each minimum; 64-bit words hold them for 32 minima each.
BITS = 2

_RANDOM = np.random.default_rng(20240607)
_FACTORS = _RANDOM.integers(1 << 31, 1 << 32, MINIMA, np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, MINIMA, np.uint32)
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words, with A-Z in
    lower case. Fewer words are one run; a text without words has none."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.array([xxh64_intdigest(w) for w in words], np.uint64)
    n = min(width, len(codes))
    found = np.full(len(codes) - n + 1, n, np.uint64)
    for i in range(n):
        found = _mixed(found * _MIX[0] + codes[i : len(codes) - n + 1 + i])
    return np.unique(found)


def minima(found: np.ndarray) -> np.ndarray:
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        part = (short[i : i + 2048, None] ^ _SHIFTS) * _FACTORS
        np.minimum(low, (part ^ (part >> np.uint32(15))).min(axis=0), out=low)
    return low


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def _signature(texts: pa.Array, width: int) -> pa.Array:
    sizes, sums, keys, packed = [], [], [], []
    for x in texts:
        found = shingles(x.as_py(), width)
        low = minima(found).astype(np.uint64)
        band = np.arange(BANDS, dtype=np.uint64)
        for row in low.reshape(BANDS, ROWS).T:
            band = _mixed(band * _MIX[0] + row)
        bits = np.zeros(-(-MINIMA // 32) * 32, np.uint64)
        bits[:MINIMA] = low & np.uint64(3)
        sizes.append(len(found))
        sums.append([found.sum(dtype=np.uint64), np.bitwise_xor.reduce(_mixed(found))] if len(found) else [0, 0])
        keys.append(band)
        packed.append((bits.reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=1, dtype=np.uint64))

    def lists(rows: list, n: int) -> pa.Array:
        flat = _signed(np.array(rows, np.uint64).ravel())
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * n), pa.array(flat))

    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), lists(sums, 2), lists(keys, BANDS), lists(packed, -(-MINIMA // 32))],
        ["size", "content", "bands", "bits"],
    )


def estimated(a: Column, b: Column) -> Column:
    """Similarity of two packed signatures, corrected for low bits that agree
    by chance."""
    differ = F.lit(0)
    for i in range(-(-MINIMA // 32)):
        x = a[i].bitwiseXOR(b[i])
        differ += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    chance = 0.5**BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


def _similar(a: pa.Array, b: pa.Array, width: int, percent: int) -> pa.Array:
    known = lru_cache(4)(lambda text: shingles(text, width))
    found = []
    for x, y in zip(a, b):
        x, y = known(x.as_py()), shingles(y.as_py(), width)
        same = len(np.intersect1d(x, y, assume_unique=True))
        found.append(same > 0 and 100 * same >= percent * (len(x) + len(y) - same))
    return pa.array(found, pa.bool_())


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a, b``) that are similar on their whole texts."""
    texts = docs.select("doc_id", "text")
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    similar = F.arrow_udf(lambda x, y: _similar(x, y, width, percent), "boolean")
    joined = pairs.join(b, "b").join(a, "a")
    return joined.withColumn("same", similar("text_a", "text_b")).filter("same").select("a", "b")


def _sharing_rare(marked: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (``a, b``) of different parts that may be similar, one of them
    ``apart``, among the documents ``marked`` (``doc_id, part, apart``).

    Two sets of the wanted similarity share one of their rarest shingles, if
    each set's rarest are one more than it may miss. Copies with many changes of
    their own have only shingles there that nobody shares.
    """
    # Taking a column of each side keeps this after the join, where only marked documents are left.
    cut = F.arrow_udf(
        lambda texts, _: pa.array([_signed(shingles(x.as_py(), width)) for x in texts], pa.list_(pa.int64())), "array<long>"
    )
    texts = docs.select("doc_id", "text").join(marked, "doc_id").withColumn("all", cut("text", "part"))
    found = stored(texts.select("doc_id", "part", "apart", F.size("all").alias("size"), F.explode("all").alias("shingle")), "shingles")
    shared = found.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    own = Window.partitionBy("doc_id")
    missed = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    rare = (
        found.join(shared, "shingle")
        .withColumn("alone", F.col("size") - F.count("*").over(own))
        .withColumn("place", F.row_number().over(own.orderBy("n", "shingle")) + F.col("alone"))
        .filter(F.col("place") <= missed)
        .select("shingle", "doc_id", "part", "apart", "size", (F.col("size") - F.col("place") + 1).alias("left"))
    )
    a, b = (rare.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in rare.columns[1:]]) for x in "xy")
    # If this is the first shingle that two sets share, what is left of both must hold all they need to share.
    enough = (100 + percent) * F.least("left_x", "left_y") >= percent * (F.col("size_x") + F.col("size_y"))
    other = F.expr("part_x != part_y AND (NOT apart_y OR doc_id_x < doc_id_y)")
    pairs = a.filter("apart_x").join(b, (a["shingle"] == b["shingle"]) & other & enough)
    return pairs.select(F.least("doc_id_x", "doc_id_y").alias("a"), F.greatest("doc_id_x", "doc_id_y").alias("b")).distinct()


def duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents whose shingle sets share ``percent`` % of their union are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to, and
    ``kept`` tells whether that is the document itself. Texts that are null or
    hold no word are linked with nothing. Rows that share a ``doc_id`` are one
    document; a null ``doc_id`` is linked with nothing and kept.

    In each bucket all classes are compared with the one that shares buckets
    with most others: in a group of copies that is the text nearest to all. Only
    if that leaves parts of a bucket apart are these compared with texts that
    share one of their rarest shingles. So a large group costs few comparisons
    for each member.
    """
    sign = F.arrow_udf(lambda texts: _signature(texts, width), "size long, content array<long>, bands array<long>, bits array<long>")
    signed = stored(docs.select(F.col("doc_id").cast("long"), F.inline(F.array(sign("text")))), "signatures")
    real = signed.filter("size > 0 AND doc_id IS NOT NULL")
    classes = stored(
        real.groupBy("size", "content").agg(F.min_by(F.struct("doc_id", "bands", "bits"), "doc_id").alias("x")).select("size", "content", "x.*"),
        "classes",
    )
    members = classes.select("doc_id", F.explode("bands").alias("key"))
    several = members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = stored(members.join(several, "key"), "buckets")
    company = buckets.groupBy("doc_id").agg(F.sum("n").alias("company"))
    hubs = buckets.join(company, "doc_id").groupBy("key").agg(F.max_by("doc_id", F.col("company") + F.pmod("doc_id", F.lit(997)) / 1000).alias("first"))
    buckets = stored(buckets.drop("n").join(hubs, "key"), "buckets")

    marks = classes.select("doc_id", "size", "bits")
    known = [marks.select(*[F.col(c).alias(f"{c}_{side}") for c in marks.columns]) for side in "ab"]
    agree = percent / 100 + (1 - percent / 100) * 0.5**BITS
    slack = 5 * (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - 0.5**BITS)

    def possible(pairs: DataFrame) -> DataFrame:
        near = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
        both = pairs.join(known[0], F.col("a") == F.col("doc_id_a")).join(known[1], F.col("b") == F.col("doc_id_b"))
        return both.filter(near & (estimated(F.col("bits_a"), F.col("bits_b")) >= percent / 100 - slack)).select("a", "b")

    ends = [F.least("first", "doc_id").alias("a"), F.greatest("first", "doc_id").alias("b")]
    first_pairs = buckets.filter("doc_id != first").select(*ends).distinct()
    links = stored(_confirmed(possible(first_pairs), docs, width, percent), "confirmed")
    parts = connected(links)

    part = F.coalesce("component", "doc_id")
    placed = stored(
        buckets.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("key", "first", "doc_id", part.alias("part")), "placed"
    )
    main = placed.filter("doc_id = first").select("key", F.col("part").alias("main"))
    torn = placed.join(main, "key").withColumn("apart", F.col("part") != F.col("main"))
    open_keys = torn.filter("apart").select("key").distinct()
    unsettled = torn.join(open_keys, "key", "left_semi").groupBy("doc_id", "part").agg(F.max("apart").alias("apart"))
    more = stored(_confirmed(possible(_sharing_rare(unsettled, docs, width, percent)), docs, width, percent), "confirmed")
    if more.limit(1).count():
        parts = connected(links.union(more))

    named = classes.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("size", "content", part.alias("component_id"))
    found = signed.select("doc_id", "size", "content").join(named, ["size", "content"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group, with the columns of ``docs``; which one is the same
    in every run.

    Rows are told apart by ``doc_id`` and text together: a text of its own stays
    even if its ``doc_id`` is also that of a copy, and a row that was delivered
    twice, or copies with a null ``doc_id``, are left once.
    """
    key = unused(docs, "row")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = duplicate_groups(keyed.select(F.col(key).alias("doc_id"), "text"), width, percent)
    dropped = stored(groups.filter("NOT kept").select(F.col("doc_id").alias(key)), "dropped")
    repeated = stored(keyed.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1").select(key), "repeated")
    once = keyed.join(dropped.union(repeated), key, "left_anti")
    again = keyed.join(repeated, key, "left_semi").join(dropped, key, "left_anti").dropDuplicates([key])
    return once.select(*docs.columns).union(again.select(*docs.columns))
