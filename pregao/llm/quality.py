"""Quality rules by how well a public tokenizer's vocabulary fits a text.

Ordinary prose of a language takes about the same number of characters per
token in every document, spreads over many tokens, and seldom falls back to
bytes. Shouting, symbol noise, word lists and repetition leave these bands.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.tables import stored, unused

WORDS = re.compile("[^ \t-\r]+")
_SYMBOLS = re.compile("[#*$%&|<>]")
_DIGIT = re.compile("[0-9]")
_NUMBERED = re.compile("(?<![^ \t-\r])[^ \t-\r0-9]*+[0-9][^ \t-\r]*+")

MEASURES = pa.struct(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("n_tokens", pa.int64()),
        ("chars_per_token", pa.float64()),
        ("byte_share", pa.float64()),
        ("entropy", pa.float64()),
        ("prose_tokens", pa.int64()),
        ("prose_per_token", pa.float64()),
    ]
)
_DDL = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, entropy double, "
    "prose_tokens long, prose_per_token double"
)


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    codes = np.array([seen.setdefault(w, len(seen)) for w in windows])
    often = np.bincount(codes)[codes] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(often)] |= often
    return int(covered.sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words."""
    words = WORDS.findall(text)
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(_SYMBOLS.findall(text)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def fertility(text: str, ids: list[int], is_byte: np.ndarray) -> tuple[int, float | None, float | None, float | None]:
    """Tokens, characters per token, share of byte tokens, and entropy in bits."""
    if not ids:
        return 0, None, None, None
    found, counts = np.unique(np.array(ids), return_counts=True)
    share = counts / len(ids)
    return len(ids), len(text) / len(ids), float(share[is_byte[found]].sum()), float(-(share * np.log2(share)).sum())


def prose_fertility(text: str, n_words: int, n_tokens: int, count: Callable[[str], int]) -> tuple[int, float | None]:
    """Tokens, and characters per token, of the words without digits: a phone
    number, card number or key takes many tokens, but tells nothing about the
    prose around it. If over a fifth of the words have digits, all words count.
    """
    words = _NUMBERED.findall(text) if _DIGIT.search(text) else []
    chars = len(text)
    if words and 5 * len(words) <= n_words:
        n_tokens -= count(" ".join(words))
        chars -= sum(map(len, words)) + len(words)
    return n_tokens, chars / n_tokens if n_tokens > 0 else None


@lru_cache(1)
def _pieces(model: bytes):
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return pieces, np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])


def measured(docs: DataFrame, model: bytes, column: str) -> DataFrame:
    """``docs`` with a struct ``column`` of word counts and vocabulary fit.

    ``model`` is the content of a sentencepiece model file. A null text counts
    as empty: its counts are 0 and its ratios null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(texts: pa.Array) -> pa.Array:
        pieces, is_byte = _pieces(shared.value)
        rows = []
        for x in texts:
            text = x.as_py() or ""
            fit = fertility(text, pieces.encode(text, num_threads=1), is_byte)
            counts = text_counts(text)
            prose = prose_fertility(text, counts[0], fit[0], lambda x: len(pieces.encode(x, num_threads=1)))
            rows.append(counts + fit + prose)
        columns = list(zip(*rows)) or [[]] * len(MEASURES)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, MEASURES)], fields=list(MEASURES))

    return docs.withColumn(column, F.arrow_udf(measure, _DDL)("text"))


def bands(measures: DataFrame, width: float = 4.0) -> DataFrame:
    """Accepted ranges per language: the median, plus or minus ``width``
    standard deviations as the quartiles tell them, and at least 6 % of the
    median for characters per token, 12 % for entropy and 0.05 for the byte
    share. Characters per token are those of the words without digits; their
    mean varies more in a short text, so ``typical_tokens`` tells the length for
    which that range holds. Texts of under 50 words do not count, and equal measures count
    once, so that a much copied text does not set the band.
    """
    names = {"prose_per_token": 0.06, "entropy": 0.12, "byte_share": 0.0}
    distinct = measures.filter("n_words >= 50").select("lang", "n_words", "prose_tokens", *names).distinct()
    quartiles = distinct.groupBy("lang").agg(
        F.percentile_approx("prose_tokens", 0.5, 2000).alias("typical_tokens"),
        *[F.percentile_approx(c, [0.25, 0.5, 0.75], 2000).alias(c) for c in names],
    )

    def half(c: str):
        spread = (F.col(c)[2] - F.col(c)[0]) / 1.349 * width
        return F.greatest(spread, F.col(c)[1] * names[c], F.lit(0.05 if c == "byte_share" else 0.0))

    return quartiles.select(
        F.col("lang").alias("band_lang"),
        "typical_tokens",
        *[(F.col(c)[1] - half(c)).alias(f"{c}_low") for c in names],
        *[(F.col(c)[1] + half(c)).alias(f"{c}_high") for c in names],
    )


def judged(docs: DataFrame, model: bytes, keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """Measure and judge every document.

    Returns the columns ``keep`` of ``docs`` (all by default) with a struct,
    and the struct's name: the measures, ``base_failed`` (under 50 words, or
    over half of the words in repeated windows) and ``kept`` (not failed, and
    inside its language's bands). A null language has bands of its own;
    repeated rows are judged alike; an empty table gives an empty result.
    """
    name = unused(docs, "quality")
    rows = measured(docs, model, name)
    if "lang" not in docs.columns:
        rows = rows.withColumn(name, F.col(name).withField("lang", F.lit(None).cast("string")))
    else:
        rows = rows.withColumn(name, F.col(name).withField("lang", F.col("lang").cast("string")))
    rows = stored(rows.select(*(docs.columns if keep is None else keep), name), "quality")
    accepted = bands(rows.select(f"{name}.*"))
    limits = unused(rows, "limits")
    joined = rows.join(
        accepted.select(F.struct("*").alias(limits)), F.col(f"{name}.lang").eqNullSafe(F.col(f"{limits}.band_lang")), "left"
    )
    failed = (F.col(f"{name}.n_words") < 50) | (100 * F.col(f"{name}.n_repeat_words") > 50 * F.col(f"{name}.n_words"))
    inside = F.lit(True)
    for c in ("prose_per_token", "entropy", "byte_share"):
        value, low, high = F.col(f"{name}.{c}"), F.col(f"{limits}.{c}_low"), F.col(f"{limits}.{c}_high")
        if c == "prose_per_token":
            wider = F.greatest(F.lit(1.0), F.sqrt(F.try_divide(F.col(f"{limits}.typical_tokens"), F.col(f"{name}.prose_tokens"))))
            more = (high - low) / 2 * (wider - 1)
            low, high = low - more, high + more
        inside &= F.coalesce(value.between(low, high), F.lit(True))
    result = F.col(name).withField("base_failed", failed).withField("kept", ~failed & inside)
    return joined.withColumn(name, result).drop(limits), name


def kept_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """The documents that pass, with the columns of ``docs``."""
    rows, name = judged(docs, model)
    return rows.filter(F.col(name)["kept"]).select(*docs.columns)
