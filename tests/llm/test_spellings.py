"""Spelling variants against a comparison of all words, on words made up for these tests."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from pregao.llm import spellings


def near(a: str, b: str) -> bool:
    """One letter inserted, deleted or replaced."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _words(letters: str, count: int, shortest: int, longest: int) -> list[str]:
    draw = random.Random(4)
    return sorted({"".join(draw.choice(letters) for _ in range(draw.randint(shortest, longest))) for _ in range(count)})


def test_pairs_of_the_acceptor():
    words = _words("abé", 300, 1, 6)
    found = [tuple(sorted(p)) for p in spellings.one_edit_pairs(words)]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a, b in combinations(words, 2) if near(a, b)}


def test_acceptor_is_minimal():
    states, _ = spellings.acceptor(["cats", "hats", "rats"])
    assert len(states) == 5


@pytest.mark.parametrize("shortest", [1, 6])
def test_variants_match_a_comparison_of_all_words(spark, shortest):
    draw = random.Random(5)
    counts = {w: draw.choice((1, 2, 3, 12, 70, 400)) for w in _words("aber", 220, shortest, 8)}
    rows = [(i, " ".join([w.upper() if i % 2 else w] * n), "clashes") for i, (w, n) in enumerate(counts.items())]
    rows += [(None, None, None), (1, "", ""), (1, "1 2 3 !", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = {r.word: r for r in spellings.variants(docs, shortest, least=2, times=5).collect()}
    words = {w: n for w, n in counts.items() if n >= 2}
    assert set(got) == set(words)
    forms = {}
    for w, n in words.items():
        others = [o for o in words if near(w, o)]
        assert got[w].n == n and got[w].n_near == len(others)
        best = min(others, key=lambda o: (-words[o], o), default=None)
        if best and words[best] >= 5 * n:
            forms[w] = best
        assert (got[w].form, got[w].form_n) == (forms.get(w), words.get(forms.get(w)))
    for w in words:
        root = w
        while root in forms:
            root = forms[root]
        assert got[w].root == root


def test_very_long_words(spark):
    """Runs of thousands of equal letters, and of one letter more or less."""
    texts = [("x" * n,) for n in (9000, 9001, 9002) for _ in range(5)] + [("x" * 4000 + "y" + "x" * 4999,)] * 25
    got = {r.word[3999:4001] + str(len(r.word)): r for r in spellings.variants(spark.createDataFrame(texts, "text string")).collect()}
    assert {k: (r.n_near, r.form_n) for k, r in got.items()} == {"xx9000": (2, 25), "xx9001": (2, None), "xx9002": (1, None), "xy9000": (1, None)}


def test_empty_tables(spark):
    assert spellings.variants(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        spellings.variants(spark.createDataFrame([], "text string"), times=1)
