"""Document scores by masked pseudo-likelihood.

A small network predicts each word from the two words on either side. Spark
counts the corpus's words, and each word that is common enough to learn from
has an output of its own. The outputs form a tree in which frequent words lie
near the root, so that a prediction costs a few steps however many words there
are. A rarer word is predicted as rare, and then spelled: its letters follow one
another as they do in all rare words. Each task trains on all of its documents,
Spark averages the tasks' weights, and the next pass starts from the average.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.tables import stored

BRANCHES, HIDDEN, SPAN = 32, 24, (-2, -1, 1, 2)
#: How often a word must occur to have weights of its own, which are about 50.
COMMON = 50
Weights = dict[str, np.ndarray]


class Vocabulary(NamedTuple):
    """``numbers`` of the common words; rare ones share the number after them.
    A row of ``nodes`` and ``turns`` is a word's way through the tree, filled up
    with -1. ``shares`` are the logarithms of how often each turn is taken, and
    ``letters`` those of how often a byte follows another in rare words."""

    numbers: dict[bytes, int]
    nodes: np.ndarray
    turns: np.ndarray
    shares: np.ndarray
    letters: np.ndarray


class Model(NamedTuple):
    vocabulary: Vocabulary
    weights: Weights


def split(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def tree(counts: list[int]) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """A Huffman code: ``nodes, turns, shares``. Nodes are numbered from the
    root. The first have up to ``BRANCHES`` branches each and lead to
    ``BRANCHES**2`` groups of words; those below have two."""
    heap = [(n, i) for i, n in enumerate(counts)]
    heapq.heapify(heap)
    above, wide, forks = np.full((2, 2 * len(counts) + 1), -1, np.int32), [], []
    while True:
        fork = len(heap) > BRANCHES**2
        take = 2 if fork else (len(heap) - 2) % (BRANCHES - 1) + 2
        below = [heapq.heappop(heap) for _ in range(min(take, len(heap)))]
        total = sum(n for n, _ in below)
        for turn, (_, i) in enumerate(below):
            above[:, i] = len(forks) + len(wide), turn
        if fork:
            forks.append(np.log(max(below[1][0], 0.5) / max(below[0][0], 0.5)))
        else:
            wide.append(np.full(BRANCHES, -20, np.float32))
            wide[-1][: len(below)] = [np.log(max(n, 0.5) / max(total, 0.5)) for n, _ in below]
        if not heap:
            break
        heapq.heappush(heap, (total, len(counts) + len(forks) + len(wide) - 1))
    made = len(forks) + len(wide)
    at, up = np.arange(len(counts)), []
    while (at >= 0).any():
        node, turn = np.where(at >= 0, above[:, at], -1)
        up.append((np.where(node >= 0, made - 1 - node, -1), turn))
        at = np.where((node >= 0) & (node < made - 1), len(counts) + node, -1)
    forked = sum((node >= len(wide)).astype(np.int32) for node, _ in up)
    steps = sum((node >= 0).astype(np.int32) for node, _ in up) - forked
    # From the root down. Forks start at the same column for all words.
    first, up = steps.max(), np.array(up, np.int32)
    nodes, turns = np.full((2, len(counts), first + forked.max()), -1, np.int32)
    for c in range(nodes.shape[1]):
        met = np.flatnonzero(steps > c if c < first else forked > c - first)
        above_leaf = (steps + forked)[met] - 1 - (c if c < first else steps[met] + c - first)
        nodes[met, c], turns[met, c] = up[above_leaf, :, met].T
    return nodes, turns.astype(np.int8), (np.array(wide[::-1]), np.array(forks[::-1], np.float32))


def counted(docs: DataFrame, common: int = COMMON) -> Vocabulary:
    """The vocabulary of all texts."""

    def count(batches):
        found: Counter = Counter()
        rows = lambda: pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})
        for batch in batches:
            for text in batch[0]:
                found.update(split(text.as_py()))
                if len(found) > 500_000:
                    yield rows()
                    found.clear()
        yield rows()

    def follow(batches):
        pairs = np.zeros(1 << 16)
        for batch in batches:
            words = batch["word"].to_pylist()
            codes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.int64)
            if words:
                times = np.repeat(batch["n"].to_numpy(), [len(w) + 1 for w in words])
                pairs += np.bincount(codes[:-1] * 256 + codes[1:], times, 1 << 16)
        at = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_pydict({"at": at, "n": pairs[at]})

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "words")
    own = counts.filter(F.col("n") >= common).toArrow()
    own = sorted(zip(own["word"].to_pylist(), own["n"].to_pylist()), key=lambda x: (-x[1], x[0]))
    rare = counts.filter(F.col("n") < common)
    pairs = rare.mapInArrow(follow, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    letters = np.ones(1 << 16)
    letters[pairs["at"].to_numpy()] += pairs["n"].to_numpy()
    letters = letters.reshape(256, 256)
    others = rare.agg(F.sum("n")).first()[0] or 0
    return Vocabulary({w: i for i, (w, _) in enumerate(own)}, *tree([*[n for _, n in own], others]), np.log(letters / letters.sum(1, keepdims=True)))


def encoded(text: str | None, vocabulary: Vocabulary) -> tuple[np.ndarray, float]:
    """Word numbers, and the log-probability of how the rare ones are spelled."""
    words, rare = split(text), len(vocabulary.numbers)
    get = vocabulary.numbers.get
    found = np.fromiter(map(get, words, repeat(rare)), np.int32, len(words))
    codes = np.frombuffer(b" ".join([b"", *[words[i] for i in np.flatnonzero(found == rare)], b""]), np.uint8)
    return found, float(vocabulary.letters[codes[:-1], codes[1:]].sum()) if len(codes) > 1 else 0.0


def windows(found: list[np.ndarray], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words in one row, and their places in it. Between texts, and at
    both ends, lie two places with a number of their own."""
    outside = len(vocabulary.numbers) + 1
    edge = np.full(2, outside, np.int32)
    row = np.concatenate([edge, *[x for f in found for x in (f, edge)]])
    return row, np.flatnonzero(row < outside)


def _parts(row: np.ndarray, at: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same for ``size`` words at a time, with the neighbours of each part."""
    for i in range(0, len(at), size):
        places = at[i : i + size]
        yield row[places[0] - 2 : places[-1] + 3], places - places[0] + 2


def initial(vocabulary: Vocabulary, seed: int = 7) -> Weights:
    """Weights that predict each word by its frequency. The last column of each
    table holds the squares of the steps' gradients."""
    draw = np.random.default_rng(seed)
    near = draw.normal(0, 0.1, (len(vocabulary.numbers) + 2, HIDDEN + 1)).astype(np.float32)
    place = np.ones((len(SPAN) + 1, HIDDEN + 1), np.float32)
    place[-1] = 0
    wide, forks = (np.zeros((*shares.shape, HIDDEN + 2), np.float32) for shares in vocabulary.shares)
    wide[..., HIDDEN], forks[..., HIDDEN] = vocabulary.shares
    for table in (near, place, wide, forks):
        table[..., -1] = 1
    return {"near": near, "place": place, "wide": wide, "forks": forks}


def _step(table: np.ndarray, at: np.ndarray, change: np.ndarray, rate: float) -> None:
    """A gradient step whose size falls with the squares summed so far."""
    rows = table.take(at, 0)
    rows[..., -1] += np.einsum("...h,...h->...", change, change) / change.shape[-1]
    rows[..., :-1] -= change * (rate / np.sqrt(rows[..., -1:]))
    table[at] = rows


def _summed(numbers: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different numbers, the sum of the rows of ``change`` that each stands for, and how many they are."""
    order, numbers, starts, times = _grouped(numbers)
    width = change.shape[1]
    total = np.zeros(len(starts) * width, np.float32)
    into = np.empty(len(order), np.int64)
    into[order] = np.repeat(np.arange(0, len(total), width), times)
    np.add.at(total, (into[:, None] + np.arange(width)).ravel(), change.ravel())
    return numbers, total.reshape(-1, width), times


def _grouped(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An order by number; each number, where it starts in that order, and how often it occurs."""
    order = np.sort(numbers.astype(np.int64) << 32 | np.arange(len(numbers)))
    numbers, order = order >> 32, order & 0xFFFFFFFF
    starts = np.concatenate([[0], np.flatnonzero(numbers[1:] != numbers[:-1]) + 1])
    return order, numbers[starts], starts, np.concatenate([starts[1:], [len(order)]]) - starts


def _forward(model: Model, row: np.ndarray, at: np.ndarray, rate: float = 0, used: Weights | None = None):
    """Log-probabilities of the words at the places ``at``. With a ``rate``, the
    tree's weights take a step, and what the words' neighbours need for theirs follows."""
    (_, nodes, turns, *_), weights = model
    place, wide, forks = weights["place"][:, :HIDDEN], weights["wide"], weights["forks"]
    around = weights["near"].take(row, 0)[:, :HIDDEN]
    inner = sum(around[2 + s : len(row) - 2 + s] * place[i] for i, s in enumerate(SPAN)) + place[-1]
    nodes, turns = nodes.take(row[at], 0), turns.take(row[at], 0)
    # Words with most forks first: those that meet one more are always the first so many.
    forked = (nodes >= len(wide)).sum(1)
    by = np.argsort(-forked)
    nodes, turns = nodes.take(by, 0).T, turns.take(by, 0).T
    hidden = np.ones((len(at), HIDDEN + 1), np.float32)
    hidden[:, :HIDDEN] = np.tanh(inner.take(at[by] - 2, 0))
    log, back = np.zeros(len(at), np.float32), np.zeros_like(hidden)
    for node, turn in zip(nodes, turns):
        if node[0] >= len(wide):
            n = np.count_nonzero(node >= 0)
            given, fork = hidden[:n], node[:n] - len(wide)
            out = forks.take(fork, 0)[:, :-1]
            side = 1 - 2 * turn[:n].astype(np.float32)
            odds = np.exp(np.clip(side * np.einsum("nh,nh->n", given, out), -60, 60))
            log[:n] -= np.log1p(odds)
            if rate:
                error = (side * odds / (1 + odds))[:, None]
                back[:n] += error * out
                rows, change, times = _summed(fork, error * given)
                _step(forks, rows, change, rate)
                if used:
                    used["forks"][rows] += times
            continue
        met = np.flatnonzero(node >= 0)
        if len(met):
            order, rows, starts, times = _grouped(node[met])
            met = met.take(order)
            given, share = hidden.take(met, 0), np.empty((len(met), BRANCHES), np.float32)
            groups = [(k, slice(a, a + n)) for k, a, n in zip(rows.tolist(), starts.tolist(), times.tolist())]
            for k, part in groups:
                np.matmul(given[part], wide[k, :, :-1].T, out=share[part])
            np.exp(np.minimum(share, 60, out=share), out=share)
            share /= (share @ np.ones(BRANCHES, np.float32))[:, None]
            taken = np.arange(len(met)), turn[met]
            log[met] += np.log(share[taken] + 1e-30)
            if rate:
                share[taken] -= 1
                out, change = np.empty((len(rows), BRANCHES, HIDDEN + 1), np.float32), np.empty_like(given)
                for j, (k, part) in enumerate(groups):
                    np.matmul(share[part].T, given[part], out=out[j])
                    np.matmul(share[part], wide[k, :, :-1], out=change[part])
                back[met] += change
                _step(wide, rows, out, rate)
                if used:
                    used["wide"][rows] += times
    inner = np.zeros_like(inner)
    inner[at[by] - 2] = (back * (1 - hidden**2))[:, :HIDDEN]
    return log[np.argsort(by)], around, inner


def train(model: Model, row: np.ndarray, at: np.ndarray, used: Weights | None = None, batch: int = 16384, rate: float = 0.1) -> None:
    """One pass over the words. Changes the model's weights, and counts in
    ``used`` how often each row of them took part."""
    weights = model.weights
    for part, places in _parts(row, at, batch):
        _, around, inner = _forward(model, part, places, rate, used)
        change, place = np.zeros((len(part), HIDDEN), np.float32), np.empty((len(SPAN) + 1, HIDDEN), np.float32)
        for k, s in enumerate(SPAN):
            near = slice(2 + s, len(part) - 2 + s)
            change[near] += inner * weights["place"][k, :HIDDEN]
            place[k] = np.einsum("nh,nh->h", inner, around[near])
        place[-1] = inner.sum(0)
        rows, change, times = _summed(part, change)
        _step(weights["near"], rows, change, rate)
        _step(weights["place"], np.arange(len(place)), place, rate)
        if used:
            used["near"][rows] += times
            used["place"] += len(places)


def _block(table: np.ndarray) -> int:
    """Rows of a table that are averaged together."""
    return max(1, (1 << 16) // math.prod(table.shape[1:]))


def fit(docs: DataFrame, passes: int = 2, common: int = COMMON) -> Model:
    """A model trained on every document. A pass starts all tasks from the same
    weights, and averages each row of theirs by how often the tasks used it."""
    context = docs.sparkSession.sparkContext
    vocabulary = counted(docs, common)
    words = context.broadcast(vocabulary)
    number = F.arrow_udf(lambda texts: pa.array([encoded(x.as_py(), words.value)[0].tobytes() for x in texts], pa.binary()), "binary")
    numbered = stored(docs.select(number("text").alias("words")), "numbered")
    # Each task hands over all weights that it changed, so there are no more tasks than cores.
    numbered = numbered.coalesce(context.defaultParallelism)
    weights = initial(vocabulary)
    sizes = {name: (_block(table), math.prod(table.shape[1:])) for name, table in weights.items()}
    for _ in range(passes):
        shared = context.broadcast(weights)

        def learn(batches):
            model = Model(words.value, {name: table.copy() for name, table in shared.value.items()})
            used = {name: np.zeros(len(table)) for name, table in model.weights.items()}
            for batch in batches:
                for i in range(0, len(batch), 512):
                    row, at = windows([np.frombuffer(x, np.int32) for x in batch.slice(i, 512)[0].to_pylist()], model.vocabulary)
                    train(model, row, at, used)
            for name, table in model.weights.items():
                at = np.flatnonzero(used[name]).astype(np.int32)
                for rows in np.split(at, np.flatnonzero(np.diff(at // sizes[name][0])) + 1) if len(at) else []:
                    values = [int(rows[0]) // sizes[name][0], rows.tobytes(), used[name][rows].tobytes(), table[rows].tobytes()]
                    yield pa.RecordBatch.from_pydict({"name": [name], **{k: [v] for k, v in zip(("block", "at", "used", "rows"), values)}})

        def mean(found: pa.Table) -> pa.Table:
            name, block = found["name"][0].as_py(), found["block"][0].as_py()
            size, width = sizes[name]
            times, total = np.zeros((size, 1)), np.zeros((size, width))
            for r in found.select(["at", "used", "rows"]).to_pylist():
                at, n = np.frombuffer(r["at"], np.int32) - block * size, np.frombuffer(r["used"])[:, None]
                times[at] += n
                total[at] += n * np.frombuffer(r["rows"], np.float32).reshape(-1, width)
            at = np.flatnonzero(times)
            rows = (total[at] / times[at]).astype(np.float32)
            return pa.table({"name": [name], "at": [(at + block * size).astype(np.int32).tobytes()], "rows": [rows.tobytes()]})

        learned = numbered.mapInArrow(learn, "name string, block long, at binary, used binary, rows binary")
        for r in learned.groupBy("name", "block").applyInArrow(mean, "name string, at binary, rows binary").toArrow().to_pylist():
            table = weights[r["name"]]
            table[np.frombuffer(r["at"], np.int32)] = np.frombuffer(r["rows"], np.float32).reshape(-1, *table.shape[1:])
    return Model(vocabulary, weights)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_words, log_likelihood`` (summed over the words, natural
    logarithm) and ``mean_log_likelihood`` of every document; texts that are
    null or hold no word score 0 and null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        sums, sizes = [], []
        for i in range(0, len(texts), 64):
            found, spelled = zip(*[encoded(x.as_py(), shared.value.vocabulary) for x in texts.slice(i, 64)])
            row, at = windows(found, shared.value.vocabulary)
            counts = np.array([len(f) for f in found], np.int64)
            log = np.concatenate([np.zeros(0), *[_forward(shared.value, part, places)[0] for part, places in _parts(row, at, 16384)]])
            ends = np.concatenate([[0.0], np.cumsum(log)])[np.concatenate([[0], np.cumsum(counts)])]
            sums.append(np.diff(ends) + spelled)
            sizes.append(counts)
        join = lambda x, kind: pa.array(np.concatenate(x) if x else [], kind)
        return pa.StructArray.from_arrays([join(sizes, pa.int64()), join(sums, pa.float64())], ["n_words", "log_likelihood"])

    result = docs.select("doc_id", F.inline(F.array(F.arrow_udf(score, "n_words long, log_likelihood double")("text"))))
    return result.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))
