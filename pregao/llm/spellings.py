"""Groups of words that are spelling variants of one another.

The vocabulary is an acceptor: a minimal automaton whose paths are the words.
Put before and after a transducer that makes one edit, it accepts exactly the
pairs of words that differ by one inserted, deleted or replaced letter. Two such
words share their first or their last half, so the acceptor is cut at the
states that half a word leads to, and each part is searched on its own.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.tables import stored

#: Different words that a task counts before it passes them on.
HELD = 400_000
_NEAR = "word string, n_near long, form_n long, form string"


def word_counts(docs: DataFrame, shortest: int = 6) -> DataFrame:
    """``word, n``: runs of Latin letters of at least ``shortest`` letters in
    ``text``, with A-Z in lower case. A null text has none."""
    runs = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def count(batches):
        found: Counter = Counter()

        def rows() -> pa.RecordBatch:
            words = pa.array(found.keys(), pa.string())
            return pa.RecordBatch.from_pydict({"word": words, "n": pa.array(found.values(), pa.int64())})

        for batch in batches:
            for text in batch[0]:
                found.update(runs.findall((text.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(found) > HELD:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def acceptor(words: list[str]) -> tuple[list[tuple[bool, dict[str, int]]], int]:
    """The minimal automaton of sorted ``words``, none empty: its states, each
    with whether a word ends there and where each letter leads, and the first."""
    states: list[tuple[bool, dict[str, int]]] = []
    known: dict[tuple, int] = {}
    ends, arcs, last = [False], [{}], ""

    def close() -> int:
        state = ends.pop(), arcs.pop()
        key = state[0], *state[1].items()
        if key not in known:
            known[key] = len(states)
            states.append(state)
        return known[key]

    for word in [*words, ""]:
        same = 0
        while same < min(len(last), len(word)) and last[same] == word[same]:
            same += 1
        while len(arcs) > same + 1:
            letter = last[len(arcs) - 2]
            at = close()
            arcs[-1][letter] = at
        for _ in word[same:]:
            ends.append(False)
            arcs.append({})
        ends[-1] |= bool(word)
        last = word
    return states, close()


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Every two of ``words`` that differ by one letter, once: the longer one
    first. The search follows the acceptor on both sides of the edit, so its
    work grows with the automaton and the pairs, not with all pairs."""
    states, start = acceptor(sorted(words))
    shared: dict[tuple[int, int], list] = {}
    edited: dict[int, list] = {}
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * max(map(len, words), default=0) + 1000))

    def both(p: int, q: int) -> list:
        """Endings that lead to the end of a word from both states. An ending is
        a letter and the rest, so that endings share their rests."""
        key = (p, q) if p < q else (q, p)
        found = shared.get(key)
        if found is None:
            (end, left), (other, right) = states[p], states[q]
            found = [()] if end and other else []
            for letter in left.keys() & right.keys():
                found += [(letter, rest) for rest in both(left[letter], right[letter])]
            shared[key] = found
        return found

    def edits(p: int) -> list[tuple[str, str, str]]:
        """Letters on either side of an edit at this state, and what follows. A
        letter left out of a run of the same letter is always its last."""
        found = edited.get(p)
        if found is None:
            found, arcs = [], list(states[p][1].items())
            for i, (a, x) in enumerate(arcs):
                found += [(a, "", text(rest)) for rest in both(x, p) if rest[:1] != (a,)]
                for b, y in arcs[:i]:
                    found += [(a, b, text(rest)) for rest in both(x, y)]
            edited[p] = found
        return found

    todo = [("", start)]
    while todo:
        before, p = todo.pop()
        for a, b, after in edits(p):
            yield before + a + after, before + b + after
        todo += [(before + letter, q) for letter, q in states[p][1].items()]


def text(ending: tuple) -> str:
    letters = []
    while ending:
        letter, ending = ending
        letters.append(letter)
    return "".join(letters)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` for every one of ``words`` (``word, n``)
    with near words: how many, and the one with the largest ``n`` (of several,
    the first in code-point order).

    A word joins the parts of its own length and of one letter less, by its
    first and its last half; a pair is counted in the part of its shorter length,
    and by its last halves only if its first halves differ.
    """
    length = F.length("word")
    places = []
    for size in (length, length - 1):
        half = F.floor(size / 2).cast("int")
        places += [F.struct(size.alias("size"), F.lit(side).alias("last"), h.alias("half")) for side, h in (
            (False, F.left("word", half)), (True, F.right("word", half)))]
    parts = words.select(F.explode(F.array(*places)).alias("part"), "word", "n")
    parts = parts.select("part.*", "word", "n").repartition("size", "last", "half").sortWithinPartitions("size", "last", "half")

    def found(key: tuple, members: dict[str, int]) -> list[tuple]:
        size, last, half = key
        h, best = len(half), {}
        if len(members) < 2:
            return []
        for pair in one_edit_pairs([w[:-h or None][::-1] if last else w[h:] for w in members]):
            a, b = (x[::-1] + half if last else half + x for x in pair)
            if len(b) != size or (last and a[:h] == b[:h]):
                continue
            for word, other in ((a, b), (b, a)):
                n, top = best.get(word, (0, (0, "")))
                best[word] = n + 1, min(top, (-members[other], other))
        return [(word, n, -top[0], top[1]) for word, (n, top) in best.items()]

    def search(batches):
        key, members, rows = None, {}, []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(dict(zip(("word", "n_near", "form_n", "form"), map(list, zip(*rows)))))

        for batch in batches:
            for *place, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                if place != key:
                    rows += found(key, members) if key else []
                    key, members = place, {}
                    if len(rows) > 50_000:
                        yield batch_of(rows)
                        rows = []
                members[word] = n
        rows += found(key, members) if key else []
        if rows:
            yield batch_of(rows)

    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return parts.mapInArrow(search, _NEAR).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form"
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (``word, form``, without circles): where a
    word ends that follows its forms. Ways double in length with each round."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = ways.join(onward, "root", "left")
        longer = stored(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        ways = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            return ways


def variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Every word of ``docs`` of at least ``shortest`` letters that occurs
    ``least`` times or more, with the word that it is a variant of.

    ``word, form, root, n, n_near, form_n``: ``form`` is the most frequent word at
    one edit if it occurs at least ``times`` as often (more than 1), else null; ``root``
    follows forms to the last, and is the word itself if it has none. Only the
    column ``text`` is read; null and empty texts have no words, repeated rows count each
    time, and an empty table gives an empty result.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(word_counts(docs, shortest).filter(F.col("n") >= least), "words")
    rows = words.join(near_words(words), "word", "left")
    better = F.col("form_n") >= times * F.col("n")
    rows = stored(
        rows.select("word", F.when(better, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(better, F.col("form_n")).alias("form_n")),
        "forms",
    )
    return rows.join(roots(rows.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
