"""Quality scores on good and bad texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pregao.llm import quality_scores


def _text(i: int) -> str:
    """Every fourth text is shouted, noisy or repetitive."""
    draw = random.Random(i)
    words = ["".join(draw.choice(("an", "er", "ti", "on", "the", "é")) for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(20, 120))]
    if i % 12 == 0:
        return " ".join(w.upper() + "!!" for w in words)
    if i % 12 == 4:
        return " ".join(w + "#$%"[len(w) % 3] * 3 for w in words)
    if i % 12 == 8:
        return " ".join(words[:2] * 40)
    return " ".join(words) + "."


def test_bad_texts_are_found_without_labels(spark):
    docs = spark.createDataFrame([(i, _text(i), "clashes") for i in range(1200)], "doc_id long, text string, score string")
    trusted = spark.createDataFrame([(i,) for i in range(1200) if i % 4 and i % 5 < 2], "doc_id long")
    rows, name = quality_scores.scored(docs, trusted)
    assert rows.columns == ["doc_id", "text", "score", name]
    held_out = [(r[name], r.doc_id % 4 > 0) for r in rows.collect() if r.doc_id % 5 >= 2]
    assert np.mean([(score >= 0.3) == good for score, good in held_out]) > 0.97


def test_share_of_good_texts(spark):
    rows = spark.createDataFrame([(i, bytearray(quality_scores.features(_text(i)).astype("<f2").tobytes())) for i in range(1200)], "i long, x binary")
    model = quality_scores.fit(rows.filter("i % 4 > 0 AND i % 5 < 2").select("x"), rows.select("x"))
    assert model.prior == pytest.approx(0.75, abs=0.06)


def test_odd_rows(spark):
    odd = [(1, None), (2, ""), (None, "text without an id"), (4, "x" * 2_000_000), (5, "same"), (5, "same")]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    nobody = spark.createDataFrame([], "doc_id long")
    rows, name = quality_scores.scored(docs, nobody, ["doc_id"])
    assert [r[name] for r in rows.collect()] == [0.5] * 6
    rows, name = quality_scores.scored(docs, docs.select("doc_id"))
    assert all(0 <= r[name] <= 1 for r in rows.collect())
    assert quality_scores.scored(docs.limit(0), nobody)[0].count() == 0
