"""Quality scores learned from trusted texts and texts of unknown quality.

Only good texts are labelled; all others are unlabelled, good and bad. The risk
of a classifier can still be estimated without bias, from the trusted texts and
the share of good texts in the corpus; where that estimate of the loss on bad
texts falls below zero, it counts as zero. Spark adds up the risk and its slopes
over the whole corpus for each step.

A text is described by how kinds of characters follow one another and by how
much of it repeats, which is alike in all languages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.sums import summed
from pregao.llm.tables import stored, unused

#: Kinds of characters, as bytes of UTF-8; bytes in none of them are one more kind.
_KINDS = (
    b" ",
    b"\t\n\v\f\r",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b".,",
    b"!?",
    b"'\"-:;()",
    b"#*$%&|<>@^~=+/\\_[]{}`",
    bytes(range(128, 256)),
)
_KIND_OF = bytes(next((i for i, kind in enumerate(_KINDS) if b in kind), len(_KINDS)) for b in range(256))
_PAIRS = (len(_KINDS) + 1) ** 2
SIZE = _PAIRS + 5
#: Scores are counted in steps of 0.01 between these.
_FARTHEST = 30


class Model(NamedTuple):
    """A score is the logistic function of ``weights`` times the scaled features
    and 1. ``prior`` is the estimated share of good texts."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float


def features(text: str | None) -> np.ndarray:
    """``SIZE`` numbers about a text; a null text is an empty one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    kinds = np.frombuffer(b" ".join([b"", data, b""]).translate(_KIND_OF), np.uint8).astype(np.int64)
    pairs = np.bincount(kinds[:-1] * (len(_KINDS) + 1) + kinds[1:], minlength=_PAIRS)
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    different, n = len(set(words)), len(words)
    more = np.log1p(n), np.log1p(different), different / max(n, 1), np.log1p(len(data)) - np.log1p(n), len(set(lines)) / max(len(lines), 1)
    return np.concatenate([np.sqrt(pairs / len(kinds)), more])


def _described(texts: pa.Array) -> pa.Array:
    return pa.array([features(x.as_py()).astype("<f2").tobytes() for x in texts], pa.binary())


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f2").reshape(-1, SIZE).astype(float)


def _scaled(x: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.column_stack([np.clip((x - mean) / spread, -8, 8), np.ones(len(x))])


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -_FARTHEST, _FARTHEST)))


def _minimised(good: DataFrame, every: DataFrame, mean: np.ndarray, spread: np.ndarray, prior: float, decay: float, steps: int) -> np.ndarray:
    """Weights of least non-negative risk, by Newton steps that are cut back
    where the risk would rise."""
    d = SIZE + 1

    def parts(rows: DataFrame, weights: np.ndarray) -> tuple:
        """Mean loss as a good and as a bad text, the slope of the latter, mean
        features and curvature."""

        def part(batch: pa.RecordBatch) -> np.ndarray:
            z = _scaled(_matrix(batch[0]), mean, spread)
            score = z @ weights
            p = _logistic(score)
            curve = (z * (p * (1 - p))[:, None]).T @ z
            return np.concatenate([[len(z), np.logaddexp(0, -score).sum(), np.logaddexp(0, score).sum()], p @ z, z.sum(0), curve.ravel()])

        found = summed(rows, part, 3 + 2 * d + d * d)
        found = found / found[0]
        return found[1], found[2], found[3 : 3 + d], found[3 + d : 3 + 2 * d], found[3 + 2 * d :].reshape(d, d)

    weights, best, least, step, size = np.zeros(d), np.zeros(d), np.inf, np.zeros(d), 1.0
    for _ in range(steps):
        as_good, as_bad, slope, centre, curve = parts(good, weights)
        _, all_bad, all_slope, _, all_curve = parts(every, weights)
        bad = all_bad - prior * as_bad
        risk = prior * as_good + max(0.0, bad) + decay / 2 * weights @ weights
        if risk < least - 1e-9:
            done, best, least, size = least - risk < 1e-6, weights, risk, 1.0
            if done:
                break
            gradient, curvature = prior * (slope - centre) + decay * weights, prior * curve
            if bad >= 0:
                gradient, curvature = gradient + all_slope - prior * slope, all_curve
            step = np.linalg.solve(curvature + decay * np.eye(d), gradient)
        else:
            size /= 4
            if size < 1e-3:
                break
        weights = best - size * step
    return best


def _share_of_good(good: DataFrame, every: DataFrame, model: Model) -> float:
    """The share of good texts: the least ratio of all texts above a score to the
    trusted ones above it, where a margin for chance is least too. Above the
    best such score hardly any text is bad."""
    bins = 200 * _FARTHEST

    def counts(rows: DataFrame) -> np.ndarray:
        def part(batch: pa.RecordBatch) -> np.ndarray:
            score = _scaled(_matrix(batch[0]), model.mean, model.spread) @ model.weights
            at = np.clip((score + _FARTHEST) * 100, 0, bins - 1).astype(np.int64)
            return np.bincount(at, minlength=bins).astype(float)

        return summed(rows, part, bins)[::-1].cumsum()

    trusted, corpus = counts(good), counts(every)
    margin = np.sqrt(np.log(40) / 2) * (trusted[-1] ** -0.5 + corpus[-1] ** -0.5)
    above, of_all = trusted / trusted[-1], corpus / corpus[-1]
    with np.errstate(divide="ignore"):
        at = np.argmin(np.where(above > 0, (of_all + margin) / above, np.inf))
    return float(np.clip(of_all[at] / above[at], 0.01, 0.99))


def fit(good: DataFrame, every: DataFrame, decay: float = 0.03, steps: int = 15) -> Model:
    """A model from the ``features`` of trusted texts and of the whole corpus.

    A first model with a share of one half finds the true share, and the second
    is fitted with that. Without trusted texts all weights are 0.
    """

    def part(batch: pa.RecordBatch) -> np.ndarray:
        x = _matrix(batch[0])
        return np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])

    n, *sums = summed(every, part, 1 + 2 * SIZE)
    mean, square = np.array(sums).reshape(2, SIZE) / max(n, 1.0)
    spread = np.sqrt(np.maximum(square - mean * mean, 0)) + 1e-3
    model = Model(mean, spread, np.zeros(SIZE + 1), 0.5)
    if good.isEmpty():
        return model
    first = model._replace(weights=_minimised(good, every, mean, spread, model.prior, decay, steps))
    prior = _share_of_good(good, every, first)
    return Model(mean, spread, _minimised(good, every, mean, spread, prior, decay, steps), prior)


def scored(docs: DataFrame, trusted: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """Columns ``keep`` of ``docs`` (all by default) with a score from 0 to 1, and
    the score's name. ``trusted`` holds the ``doc_id`` of texts known to be good.

    Only ``text`` is judged. Null texts count as empty; a null ``doc_id`` is never
    trusted; repeated rows are scored alike; without trusted texts every score is
    0.5, and an empty table gives an empty result.
    """
    name = unused(docs, "score")
    columns = docs.columns if keep is None else keep
    rows = docs.withColumn(name, F.arrow_udf(_described, "binary")("text"))
    rows = stored(rows.select(*{c: None for c in [*columns, "doc_id", name]}), "features")
    good = stored(rows.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi").select(name), "trusted")
    model = fit(good, rows.select(name))

    def score(column: pa.Array) -> pa.Array:
        x = _matrix(column) if len(column) else np.zeros((0, SIZE))
        return pa.array(_logistic(_scaled(x, model.mean, model.spread) @ model.weights))

    return rows.withColumn(name, F.arrow_udf(score, "double")(name)).select(*columns, name), name
