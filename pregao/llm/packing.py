"""Packing documents into training sequences by bin completion.

Only the lengths of pieces matter, and there are at most as many as a sequence
has tokens. So the plan is made from one count per length, however large the
corpus, and Spark deals the pieces out to its places.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregao.llm.encoding import BYTE_LEVEL_PATTERN, byte_level_encoding
from pregao.llm.tables import stored

Plan = list[tuple[tuple[int, ...], int]]


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int = 2, size: int = 1024) -> DataFrame:
    """Encode every text, add ``end_id``, and cut what exceeds ``size``.

    Returns ``doc_id, piece, start, length, ids_crc32``. All pieces of a cut
    document but its first hold ``size`` tokens. A null or empty text is one
    piece that holds the end id. Repeated rows give repeated pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(texts: pa.Array) -> pa.Array:
        encoding = byte_level_encoding(shared.value, BYTE_LEVEL_PATTERN)
        rows = []
        for x in texts:
            ids = np.array([*encoding.encode_ordinary(x.as_py() or ""), end_id], "<u4")
            first = (len(ids) - 1) % size + 1
            edges = [0, *range(first, len(ids) + 1, size)]
            rows.append([(i, a, b - a, crc32(ids[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))])
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        flat = [p for row in rows for p in row]
        parts = [pa.array([p[i] for p in flat], f.type) for i, f in enumerate(kind)]
        offsets = np.cumsum([0, *map(len, rows)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(parts, fields=list(kind)))

    pieces = F.arrow_udf(cut, "array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    return docs.select("doc_id", F.inline(pieces("text")))


def best_fit(left: dict[int, int], size: int) -> Plan:
    """Put each piece, longest first, where it leaves the least room."""
    rooms: dict[int, Plan] = {}
    free: list[int] = []

    def keep(room: int, filling: tuple[int, ...], times: int) -> None:
        if room not in rooms:
            rooms[room] = []
            insort(free, room)
        rooms[room].append((filling, times))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            room, filling, times = size, (), n
            i = bisect_left(free, length)
            if i < len(free):
                room = free[i]
                filling, times = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], free[i]
            each = min(room // length, n)
            used = min(times, n // each)
            keep(room - each * length, filling + (length,) * each, used)
            n -= each * used
            if filling and times > used:
                keep(room, filling, times - used)
    return [x for found in rooms.values() for x in found]


def _fillings(room: int, left: dict[int, int], most: int, waste: float) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with one or two of the pieces left
    (lengths rising). What a filling dominates would fit in its place: a piece of
    the full room dominates all, and a longer pair any pair of shorter pieces.
    Those that leave at most ``waste`` come first, the longest pieces leading,
    since short ones are easier to place later; then the others by waste."""
    sizes = list(left)
    fit = bisect_right(sizes, room)
    if not fit:
        return [()]
    found = [(room - sizes[fit - 1], (sizes[fit - 1],))]
    longest = 0
    for i in range(fit - 1, -1, -1):
        a = sizes[i]
        if not found[0][0] or 2 * a <= longest:
            break
        j = bisect_right(sizes, min(room - a, a))
        if j and sizes[j - 1] == a and left[a] < 2:
            j -= 1
        if j and a + sizes[j - 1] > longest:
            longest = a + sizes[j - 1]
            found.append((room - longest, (a, sizes[j - 1])))
            if longest == room:
                break
    return [f for _, f in sorted(found, key=lambda x: (max(0, x[0] - waste), len(x[1]), -x[1][0]))[:most]]


def _complete(left: dict[int, int], size: int, most: int, waste: float) -> dict[tuple[tuple[int, ...], int], None]:
    """Whole sequences around the largest piece left, with what room a filling
    leaves filled by best fit, and how often the counts allow each."""
    largest = next(reversed(left))
    others = {s: n - (s == largest) for s, n in left.items() if n > (s == largest)}
    sizes, found = list(others), {}
    for filling in _fillings(size - largest, others, most, waste):
        taken = Counter((largest, *filling))
        room = size - largest - sum(filling)
        i = bisect_right(sizes, room)
        while i:
            fits = sizes[i - 1]
            if n := min(room // fits, left[fits] - taken[fits]):
                taken[fits] += n
                room -= n * fits
            i = min(i - 1, bisect_right(sizes, room))
        found[tuple(sorted(taken.elements(), reverse=True)), min(left[s] // n for s, n in taken.items())] = None
    return found


def plan_sequences(counts: dict[int, int], size: int = 1024, branches: int = 4, nodes: int = 500) -> Plan:
    """Fill as few sequences as possible with ``counts[length]`` pieces.

    Depth-first bin completion: each node fills sequences around the largest
    piece left, and is cut off when the tokens left cannot fit in fewer sequences
    than the best plan so far. Best fit completes the plan of every node, so the
    result never needs more sequences than best fit alone. The room that a better
    plan may waste is spread over its sequences; as it is not known how evenly
    that is best done, there is one search of ``nodes`` nodes for each of three
    shares. All end at the lower bound. Returns fillings and how often to use each.
    """
    whole = {s: n for s, n in sorted(counts.items()) if n}
    total = sum(s * n for s, n in whole.items())
    bound = max(math.ceil(total / size), sum(n for s, n in whole.items() if 2 * s > size))
    best = best_fit(whole, size)
    fewest = sum(n for _, n in best)
    for share in (0.5, 0.75, 1):
        stack, visits = [(whole, total, 0, None)], 0
        while stack and visits < nodes and fewest > bound:
            left, tokens, used, steps = stack.pop()
            spare = (fewest - 1 - used) * size - tokens
            if spare < 0:
                continue
            visits += 1
            rest = best_fit(left, size)
            if used + sum(n for _, n in rest) < fewest:
                fewest, best = used + sum(n for _, n in rest), rest
                done = steps
                while done:
                    done, step = done
                    best.append(step)
            if not left:
                continue
            waste = share * spare / max(1, fewest - 1 - used)
            for filling, times in reversed(_complete(left, size, branches, waste)):
                after = dict(left)
                for s, n in Counter(filling).items():
                    after[s] -= n * times
                    if not after[s]:
                        del after[s]
                stack.append((after, tokens - times * sum(filling), used + times, (steps, (filling, times))))
    return best


def _places(plan: Plan) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, first sequence, pieces in a sequence, offset)."""
    places: dict[int, list] = {}
    ranks: Counter = Counter()
    sequence = 0
    for filling, times in plan:
        offset = 0
        for length, n in Counter(filling).items():
            places.setdefault(length, []).append((ranks[length], sequence, n, offset))
            ranks[length] += n * times
            offset += n * length
        sequence += times
    return {k: np.array(v, np.int64) for k, v in places.items()}


def pack(pieces: DataFrame, size: int = 1024, group: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``size``.

    ``pieces`` needs ``doc_id, piece, length, ids_crc32`` and is read more than
    once. Pieces of one length are numbered in groups of about ``group``, so
    that a common length spreads over many tasks. Equal rows may swap places;
    an empty table gives an empty result.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, size)))
    groups = 1 + max(counts.values(), default=0) // group
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    keys = ["length", "_group"]
    before = dealt.groupBy(*keys).agg(F.count("*").alias("_n")).select(
        *keys,
        F.coalesce(F.sum("_n").over(Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    within = F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id", "piece", "ids_crc32"))
    ranked = dealt.withColumn("_rank", within - 1).join(before, keys).withColumn("_rank", F.col("_rank") + F.col("_before"))

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        found = np.zeros((2, len(ranks)), np.int64)
        for length in np.unique(lengths):
            of = np.flatnonzero(lengths == length)
            steps = places.value[length]
            first, sequence, n, offset = steps[np.searchsorted(steps[:, 0], ranks[of], "right") - 1].T
            found[0, of] = sequence + (ranks[of] - first) // n
            found[1, of] = offset + (ranks[of] - first) % n * length
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    placed = F.arrow_udf(place, "sequence_id long, offset long")("length", "_rank")
    return ranked.withColumn("_place", placed).select(*pieces.columns, "_place.*")


def packed_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, size: int = 1024) -> DataFrame:
    """Encode, cut and pack every document; see ``token_pieces`` and ``pack``."""
    return pack(stored(token_pieces(docs, vocabulary, end_id, size), "pieces"), size)
