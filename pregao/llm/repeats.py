"""Removing passages that repeat across documents, by bucket refinement.

Two positions are in one bucket of depth ``d`` if their next ``d`` bytes are
equal. A bucket is named by a hash, so that its name is the same in every task,
and buckets of depth ``2d`` are named by those of depth ``d`` at a position and
``d`` bytes later: each refinement reuses the last. Sorting one bucket out by
later ones is needed only where a bucket holds several documents:

1. Every run of 50 bytes holds 27 positions of depth 24, and the one with the
   least name speaks for it. Positions that speak alone in their bucket end here.
2. The rest are refined by the bucket of their whole surroundings, all runs
   they speak for. Most copies agree there.
3. Surroundings that only partly agree are cut into groups of five runs, which
   are dealt with in the same way by the 46 bytes that a group's runs share, and
   what is open after that into single runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.tables import stored

LENGTH, DEPTH = 50, 24
#: Runs in a group, one refinement after another. The last must be 1.
GROUPS = (5, 1)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _refined(now: np.ndarray, later: np.ndarray) -> np.ndarray:
    x = now * _A
    x ^= later + _B
    x ^= x >> np.uint64(32)
    x *= _B
    x ^= x >> np.uint64(29)
    return x


def buckets(text: bytes, *depths: int) -> list[np.ndarray]:
    """Names of the buckets of each of the ``depths`` (rising, from 8) at each
    position. The first buckets hold equal runs of 8 bytes, read as numbers."""
    grams = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    names, depth, found = _refined(grams, np.uint64(1)), 8, []
    for wanted in depths:
        while 2 * depth <= wanted:
            names = _refined(names[:-depth], names[depth:])
            depth *= 2
        found.append(_refined(names[: len(names) - (wanted - depth)], names[wanted - depth :]))
    return found


def _around(full: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Names of the stretches from the runs ``first`` to the runs ``last``."""
    return _refined(_refined(full[first], full[last]), (last - first).astype(np.uint64))


def speakers(text: bytes) -> tuple[np.ndarray, ...]:
    """For each position that speaks: the names of its bucket and of its
    surroundings, the first run it speaks for, how many runs, and its distance
    from the first."""
    if len(text) < LENGTH:
        return (np.zeros(0, np.uint64),) * 5
    short, full = buckets(text, DEPTH, LENGTH)
    least = (short & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(short), dtype=np.uint64)
    width, span = 1, LENGTH - DEPTH + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.concatenate([first[1:], [len(at)]]) - 1
    return short[at[first]], _around(full, first, last), first, last - first + 1, at[first] - first


def grouped(text: bytes, first: np.ndarray, runs: np.ndarray, ahead: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """The runs of some speakers in groups of up to ``size``, described as
    ``speakers`` does. Groups are counted from the speaker, so that equal runs
    are in equal groups; a group's name is that of the bytes all its runs share."""
    if len(text) < LENGTH or not len(first):
        return (np.zeros(0, np.uint64),) * 5
    short, full = buckets(text, LENGTH - size + 1, LENGTH)
    speaker = np.repeat(first + ahead, runs)
    run = np.arange(len(speaker)) - np.repeat(np.cumsum(runs) - runs - first, runs)
    inside = run < len(full)
    speaker, run = speaker[inside], run[inside]
    group = speaker - (speaker - run) // size * size
    starts = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (speaker[1:] != speaker[:-1])]))
    ends = np.concatenate([starts[1:], [len(run)]]) - 1
    a, b = run[starts], run[ends]
    return short[group[starts]], _around(full, a, b), a, b - a + 1, speaker[starts] - a


_DDL = "array<struct<name:long,around:long,place:long>>"


def packed(first: np.ndarray, runs: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """A speaker's place as one number, which halves what is shuffled beside the
    names. It speaks for at most 27 runs, and lies at most 26 bytes ahead."""
    return (first.astype(np.int64) << 10) | (runs.astype(np.int64) << 5) | ahead.astype(np.int64)


def unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 10, (place >> 5) & 31, place & 31


def _lists(rows: list[tuple]) -> pa.Array:
    offsets = np.cumsum([0, *(len(r[0]) for r in rows)]).astype(np.int32)
    columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, np.uint64)] * 5
    parts = [columns[0].view(np.int64), columns[1].view(np.int64), packed(*columns[2:])]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(c) for c in parts], ["name", "around", "place"]))


def _speak(texts: pa.Array) -> pa.Array:
    return _lists([speakers(x.as_buffer().to_pybytes() if x.is_valid else b"") for x in texts])


def _pressed(texts: pa.Array) -> pa.Array:
    import zstandard

    press = zstandard.ZstdCompressor(level=1)
    return pa.array([press.compress(x.as_buffer() if x.is_valid else b"") for x in texts], pa.binary())


def _plain(data: pa.Array):
    import zstandard

    plain = zstandard.ZstdDecompressor()
    return (plain.decompress(x.as_py()) for x in data)


def _grouped(data: pa.Array, places: pa.Array, size: int) -> pa.Array:
    rows = []
    for text, at in zip(_plain(data), places):
        rows.append(grouped(text, *unpacked(at.values.to_numpy()), size))
    return _lists(rows)


def _cleaned(data: pa.Array, places: pa.Array) -> pa.Array:
    sizes, removed, spans, kept = [], [], [], []
    for text, at in zip(_plain(data), places):
        first, runs, _ = unpacked(at.values.to_numpy() if at.is_valid else np.zeros(0, np.int64))
        inside = first < len(text)
        first, end = first[inside], np.minimum(len(text), first[inside] + runs[inside] - 1 + LENGTH)
        edges = np.bincount(first, minlength=len(text) + 1) - np.bincount(end, minlength=len(text) + 1)
        covered = np.cumsum(edges[:-1]) > 0
        sizes.append(len(text))
        removed.append(int(covered.sum()))
        spans.append(int((covered & ~np.concatenate([[False], covered[:-1]])).sum()) if len(text) else 0)
        kept.append(np.frombuffer(text, np.uint8)[~covered].tobytes())
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
        ["n_bytes", "n_removed", "n_spans", "kept"],
    )


def _settled(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of rows ``doc_id, name, around, place``: those that an earlier
    document holds as a whole, and those that it may hold in part."""
    dealt = rows.repartition("name")
    # Both uses of the dealt rows name every column, so that they share one shuffle.
    full = F.count("place")
    several = dealt.groupBy("name").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("around") < F.max("around")).alias("mixed"), full.alias("n")
    )
    shared = stored(dealt.join(several.filter("low < high AND n > 1").drop("n", "high"), "name"), "shared")
    alike = shared.filter("NOT mixed AND low < doc_id")

    mixed = shared.filter("mixed").drop("low", "mixed")
    origins = stored(mixed.groupBy("name", "around").agg(F.min("doc_id").alias("origin")), "origins")
    placed = mixed.join(origins, ["name", "around"])
    open_names = origins.groupBy("name").agg(F.min("origin").alias("low"), F.max("origin").alias("high")).filter("low < high")
    unsettled = placed.filter("origin = doc_id").join(open_names, "name", "left_semi")
    copied = alike.select("doc_id", "place").union(placed.filter("origin < doc_id").select("doc_id", "place"))
    return copied, unsettled.select("doc_id", "place")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document.

    Each byte of a text (UTF-8) goes that is covered by 50 bytes which also
    start in a document with a smaller ``doc_id``; ``kept`` holds the others.
    A null text counts as empty. A null ``doc_id`` keeps its text, and so does
    any text under 50 bytes. Rows that share a ``doc_id`` are one document:
    what repeats elsewhere goes at the same places of each.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pressed = texts.select("doc_id", F.arrow_udf(_pressed, "binary")("text").alias("data"))
    speak = F.arrow_udf(_speak, _DDL)
    place = F.collect_list("place").alias("places")

    copied, unsettled = _settled(texts.filter("doc_id IS NOT NULL").select("doc_id", F.inline(speak("text"))))
    for size in GROUPS:
        cut = F.arrow_udf(lambda data, places, size=size: _grouped(data, places, size), _DDL)
        unsettled = pressed.join(unsettled.groupBy("doc_id").agg(place), "doc_id").select("doc_id", F.inline(cut("data", "places")))
        more, unsettled = _settled(unsettled)
        copied = copied.union(more)

    cleaned = F.arrow_udf(_cleaned, "n_bytes long, n_removed long, n_spans long, kept binary")
    places = copied.groupBy("doc_id").agg(place)
    return pressed.join(places, "doc_id", "left").select("doc_id", F.inline(F.array(cleaned("data", "places"))))


def digests(cleaned: DataFrame) -> DataFrame:
    """The result of ``without_repeats`` with a digest in place of ``kept``."""
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
