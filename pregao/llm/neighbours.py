"""Approximate nearest neighbours by inner product: one hierarchical navigable
small-world graph per shard, with the shards' results merged.

Nodes of a shard are in random order, and level ``l`` holds the first
``n / 16**l`` of them, so each level is one flat array of neighbour numbers.
Vectors get one more component that makes their norms equal; then the largest
inner product is also the nearest vector, whatever the norms were.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregao.llm.tables import stored

LINKS, BRANCHING, BLOCK, ENTRIES = 32, 16, 512, 16
#: Queries that share one copy of a shard's graph on its way to a task.
SENT = 4096


def _best(scores: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` largest scores of each row, largest first."""
    if scores.shape[1] > n:
        part = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    else:
        part = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return np.take_along_axis(part, np.argsort(-np.take_along_axis(scores, part, 1), axis=1, kind="stable"), 1)


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int, at_once: int = 4):
    """Best-first search of one level for a block of queries side by side.
    Returns node numbers (-1: none) and scores, best first."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), bool)
    seen[:, -1] = True
    seen[rows, entry] = True
    nodes, open_ = entry, np.ones(entry.shape, bool)
    scores = np.einsum("qnd,qd->qn", vectors[entry], queries)
    while open_.any():
        chosen = _best(np.where(open_, scores, -np.inf), min(at_once, nodes.shape[1]))
        live = np.take_along_axis(open_, chosen, 1)
        np.put_along_axis(open_, chosen, False, 1)
        near = np.where(live[:, :, None], links[np.take_along_axis(nodes, chosen, 1)], -1).reshape(len(queries), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        new = ~seen[rows, near]
        seen[rows, near] = True
        found = np.where(new, np.einsum("qnd,qd->qn", vectors[near], queries), -np.inf)
        nodes, scores, open_ = np.hstack([nodes, near]), np.hstack([scores, found]), np.hstack([open_, new])
        keep = _best(scores, beam)
        nodes, scores, open_ = (np.take_along_axis(x, keep, 1) for x in (nodes, scores, open_))
    return np.where(np.isfinite(scores), nodes, -1), scores


def _link(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, near: np.ndarray) -> None:
    """Link ``new`` nodes with their ``near`` ones both ways; a node that has
    too many links keeps the nearest."""
    a, b = np.repeat(new, near.shape[1]), near.ravel()
    a, b = a[b >= 0], b[b >= 0]
    touched = np.unique(np.concatenate([a, b]))
    old = links[touched]
    source = np.concatenate([a, b, np.repeat(touched, LINKS)[old.ravel() >= 0]])
    target = np.concatenate([b, a, old.ravel()[old.ravel() >= 0]])
    pairs = np.unique(source.astype(np.int64) * len(links) + target)
    source, target = pairs // len(links), pairs % len(links)
    scores = np.concatenate([np.einsum("nd,nd->n", vectors[source[i : i + 65536]], vectors[target[i : i + 65536]]) for i in range(0, len(source), 65536)])
    order = np.lexsort((-scores, source))
    source, target = source[order], target[order]
    rank = np.arange(len(source)) - np.searchsorted(source, source)
    links[touched] = -1
    links[source[rank < LINKS], rank[rank < LINKS]] = target[rank < LINKS]


def build(vectors: np.ndarray, beam: int = 64) -> list[np.ndarray]:
    """Neighbour arrays of all levels, the lowest first. ``vectors`` have equal norms."""
    sizes = [len(vectors)]
    while sizes[-1] > 2 * BLOCK:
        sizes.append(sizes[-1] // BRANCHING + 1)
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1, np.int32)
        done = min(size, BLOCK)
        scores = vectors[:done] @ vectors[:done].T
        np.fill_diagonal(scores, -np.inf)
        if done > 1:
            _link(vectors, links, np.arange(done), _best(scores, min(LINKS // 2, done - 1)))
        while done < size:
            new = np.arange(done, min(size, 2 * done, done + BLOCK))
            entry = descend(vectors, levels if levels and len(levels[0]) <= done else [], vectors[new])
            near, _ = _walk(vectors, links, vectors[new], entry, beam)
            _link(vectors, links, new, near[:, : LINKS // 2])
            done = new[-1] + 1
        levels.insert(0, links)
    return levels


def descend(vectors: np.ndarray, upper: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The nearest nodes of the upper levels (lowest first) for each query. The top
    is compared as a whole and several nodes lead on, since links within a tight
    cluster rarely lead out of it."""
    top = min(len(vectors), len(upper[-1]) if upper else BLOCK)
    entry = _best(queries @ vectors[:top].T, ENTRIES)
    for links in reversed(upper[:-1]):
        entry = _walk(vectors, links, queries, entry, ENTRIES)[0]
    return entry


def _array(data: pa.Scalar, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), kind).reshape(-1, width)


def index(vectors: DataFrame, shard_rows: int = 8192) -> DataFrame:
    """A graph for each shard of about ``shard_rows`` vectors: ``shard, width,
    ids, vectors, links`` with flat arrays. ``vectors`` needs ``vec_id`` and
    ``embedding``, all of one length."""
    shards = max(1, -(-vectors.count() // shard_rows))

    def make(table: pa.Table) -> pa.Table:
        table = table.sort_by("at").combine_chunks()
        plain = np.stack(table["embedding"].to_numpy()).astype(np.float32)
        square = (plain.astype(float) ** 2).sum(1)
        even = np.hstack([plain, np.sqrt(np.maximum(0, square.max() - square))[:, None].astype(np.float32)])
        return pa.table(
            {
                "shard": table["shard"][:1],
                "width": pa.array([even.shape[1]], pa.int32()),
                "ids": [table["vec_id"].to_numpy().astype("<i8").tobytes()],
                "vectors": [even.tobytes()],
                "links": pa.array([[x.tobytes() for x in build(even)]], pa.list_(pa.binary())),
            }
        )

    dealt = vectors.withColumn("at", F.xxhash64("vec_id")).withColumn("shard", F.pmod("at", F.lit(shards)).cast("int"))
    schema = "shard int, width int, ids binary, vectors binary, links array<binary>"
    return stored(dealt.select("shard", "at", "vec_id", "embedding").groupBy("shard").applyInArrow(make, schema), "graphs")


def search(graphs: DataFrame, queries: DataFrame, k: int, beam: int = 128) -> DataFrame:
    """``query_id, vec_id, score`` of each query's ``k`` nearest in every shard.
    Queries (``query_id, embedding``) go to the shards in blocks."""
    blocks = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(1 + queries.count() // SENT)))
    packed = blocks.groupBy("block").agg(F.collect_list("query_id").alias("queries"), F.collect_list("embedding").alias("wanted"))
    shards = graphs.select("shard").distinct().count()
    sent = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(0, shards - 1)))))

    def find(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i] for name in batch.schema.names}
                width = row["width"].as_py()
                ids, vectors = np.frombuffer(row["ids"].as_buffer(), "<i8"), _array(row["vectors"], "<f4", width)
                levels = [_array(x, "<i4", LINKS) for x in row["links"].values]
                asked = row["queries"].values.to_numpy()
                wanted = row["wanted"].values.flatten().to_numpy().reshape(len(asked), -1).astype(float)
                for start in range(0, len(asked), BLOCK):
                    names, block = asked[start : start + BLOCK], wanted[start : start + BLOCK]
                    short = np.hstack([block, np.zeros((len(block), 1))]).astype(np.float32)
                    near, _ = _walk(vectors, levels[0], short, descend(vectors, levels[1:], short), beam)
                    exact = np.where(near >= 0, np.einsum("qnd,qd->qn", vectors[near, :-1].astype(float), block), -np.inf)
                    best = _best(exact, k)
                    at, scores = np.take_along_axis(near, best, 1).ravel(), np.take_along_axis(exact, best, 1).ravel()
                    good = at >= 0
                    yield pa.RecordBatch.from_pydict(
                        {"query_id": np.repeat(names, best.shape[1])[good], "vec_id": ids[at[good]], "score": scores[good]}
                    )

    return sent.join(graphs, "shard").mapInArrow(find, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, shard_rows: int = 8192) -> DataFrame:
    """The ``k`` nearest other vectors, by inner product, of each vector whose
    ``vec_id`` is divisible by ``every``: ``query_id, rank, vec_id, score``.

    Vectors that are null, zero, or hold nulls or non-finite numbers take no
    part, nor do those of another length than most. Equal vectors are one node
    of the graph, whose ``k + 1`` smallest ids stand for all; ties go to the
    smaller id. Repeated ``vec_id``s count once for each different vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).filter(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    common = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = whole.filter(F.size("embedding") == (common.n if common else 0)).distinct()

    equal = Window.partitionBy("embedding").orderBy("vec_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = whole.select("*", F.row_number().over(equal).alias("place"), F.first("vec_id").over(equal).alias("node"))
    members = stored(ranked.filter(F.col("place") <= k + 1), "vectors")
    nodes = members.filter("place = 1").select("vec_id", "embedding")
    queries = whole.filter(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "embedding")

    found = search(index(nodes, shard_rows), queries, k + 1).withColumnRenamed("vec_id", "node")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    others = found.join(members.select("node", "vec_id"), "node").filter("vec_id != query_id")
    return others.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
