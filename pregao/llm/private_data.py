"""Personal data in texts: fixed patterns, and weaker candidates that
labelers vote on.

Emails, IP addresses, payment cards and international phone numbers count by
their form. National phone numbers, identity numbers, bank accounts, spelt-out
emails and titled names need more than that. Labelers vote on every span by its
form, by gazetteers and by what stands around it; expectation-maximisation over all votes of the
corpus tells how far to trust each, and a span classifier trained on the
outcome decides.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.tables import stored, unused
from pregao.llm.votes import reliabilities, train

BASE = ("email", "ip", "card", "phone")
WEAK = ("account", "identity", "national_phone", "spelt_email", "name")
KINDS = BASE + WEAK

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_WEAK = {
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "identity": re.compile(r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "national_phone": re.compile(r"(?<![\w+.-])\(?[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -][0-9]{4}(?![\w-])"),
    "spelt_email": re.compile(r"(?<!\w)[\w.]{2,64} ?[(\[](?:at|AT)[)\]] ?[\w-]{2,64} ?[(\[](?:dot|DOT)[)\]] ?[a-z]{2,10}(?!\w)"),
    "name": re.compile(r"(?<!\w)(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora)\.? [^\W\d_]{2,30}(?: [^\W\d_]{2,30})?"),
}
#: Given names common in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    """
    James Mary John Patricia Robert Jennifer Michael Linda David Elizabeth William Barbara Richard Susan Joseph Jessica
    Thomas Sarah Charles Karen Daniel Nancy Matthew Lisa Anthony Betty Mark Margaret Paul Sandra Steven Emily Andrew Emma
    Hans Anna Peter Ursula Wolfgang Monika Klaus Petra Jürgen Sabine Dieter Renate Manfred Helga Stefan Karin Andreas Brigitte
    Jean Marie Pierre Nathalie Michel Isabelle Philippe Sylvie Alain Catherine Nicolas Françoise Christophe Valérie Laurent Julie
    José María Juan Carmen Antonio Ana Manuel Isabel Francisco Dolores Javier Pilar Carlos Lucía Miguel Teresa Luis Rosa
    """.split()
)
#: Domains where people have private mailboxes.
_MAILBOXES = frozenset("gmail googlemail yahoo hotmail outlook icloud aol gmx web orange free proton protonmail".split())
_WORD = re.compile(r"[^\W\d_]+")
#: Words before personal data, and before numbers that are none.
_CUES = re.compile(r"\b(?:phone|tel|call|mobile|fax|mail|contact|name|ssn|iban|born|telefon|anruf|konto|téléphone|appel|compte|teléfono|correo|cuenta)\b", re.I)
_OTHER = re.compile(r"\b(?:version|isbn|order|invoice|part|section|page|license|model|build|chapter)\b", re.I)


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four fixed patterns, by kind and start."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m.group()) <= 15]
    return found


def valid_account(value: str) -> bool:
    """Whether an international account number has the right check digits."""
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def form_vote(kind: str, value: str) -> int:
    """What the form of a span alone says: 1 for personal data, 0 against, -1 nothing."""
    if kind == "account":
        return int(valid_account(value))
    if kind == "identity":
        area, group, serial = value.split("-")
        return int(area not in ("000", "666") and area < "900" and group != "00" and serial != "0000")
    if kind == "national_phone":
        return 0 if len({c for c in value if c.isdigit()}) < 3 else 1 if value[0] in "(0" else -1
    if kind == "name":
        return 1 if all(w[0].isupper() for w in value.split()) else 0
    return 1


def candidates(text: str) -> list[tuple[int, ...]]:
    """All spans: kind, start, end, four votes and a shape. Weak spans that
    touch a fixed one, or a weak one of a kind listed earlier, are left out.

    The labelers look at a span's form, at names and mailbox domains known from
    lists, at the words before it, and at its company: personal data seldom
    stands alone, so another kind of span within 100 characters is a yes.
    """
    spans = base_spans(text)
    taken = bytearray(len(text))
    for _, start, end in spans:
        taken[start:end] = b"\1" * (end - start)
    for kind, pattern in _WEAK.items():
        for m in pattern.finditer(text):
            start, end = m.span()
            if taken.find(1, start, end) < 0:
                taken[start:end] = b"\1" * (end - start)
                spans.append((kind, start, end))
    company = set()
    order = sorted(range(len(spans)), key=lambda i: spans[i][1:])
    for i, j in zip(order, order[1:]):
        if spans[i][0] != spans[j][0] and spans[j][1] - spans[i][2] <= 100:
            company |= {i, j}
    rows = []
    for i, (kind, start, end) in enumerate(spans):
        value, before = text[start:end], text[max(0, start - 40) : start]
        words = _WORD.findall(value)
        known = not GIVEN_NAMES.isdisjoint(words + _WORD.findall(before)) or ("email" in kind and not _MAILBOXES.isdisjoint(words))
        context = 0 if _OTHER.search(before) else 1 if _CUES.search(before) else -1
        rows.append((KINDS.index(kind), start, end, form_vote(kind, value), 1 if known else -1, context, 1 if i in company else -1, min(3, len(value) // 10)))
    return rows


VOTES = ("form", "gazetteer", "context", "company")
_KEYS = ("kind", *VOTES, "shape")
_FIELDS = ("kind", "start", "end", *VOTES, "shape")
_DDL = f"array<struct<{','.join(f'{f}:int' for f in _FIELDS)}>>"


def _found(texts: pa.Array) -> pa.Array:
    rows = [candidates(x.as_py() or "") for x in texts]
    flat = np.array([r for row in rows for r in row], np.int32).reshape(-1, len(_FIELDS))
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], _FIELDS))


def _features(rows: np.ndarray) -> np.ndarray:
    kind, votes, shape = rows[:, 0], rows[:, 1:-1], rows[:, -1]
    return np.hstack([np.eye(len(KINDS))[kind], votes == 1, votes == 0, np.eye(4)[shape]]).astype(float)


def span_classifier(found: DataFrame, column: str) -> dict[tuple[int, ...], float]:
    """Probability of personal data for every kind, votes and shape that occur.
    There are at most 9 x 3 ** 4 x 4 of these, so the driver sees no more rows."""
    seen = found.select(F.inline(column)).groupBy(*_KEYS).count().collect()
    if not seen:
        return {}
    rows, counts = np.array([r[:-1] for r in seen]), np.array([r[-1] for r in seen], float)
    features = _features(rows)
    weights = train(features, reliabilities(rows[:, 1:-1], counts), counts)
    scores = 1 / (1 + np.exp(-features @ weights[:-1] - weights[-1]))
    return {tuple(r): float(s) for r, s in zip(rows.tolist(), scores)}


def with_spans(docs: DataFrame, keep: list[str] | None = None, least: float = 0.5) -> tuple[DataFrame, str]:
    """The columns ``keep`` of ``docs`` (all by default) with an array of the
    spans found (``kind, start, end`` in code points, sorted by kind and
    start), and the array's name. Fixed patterns always stay; weak ones need a
    probability of ``least`` and a vote for them. A null text has none."""
    name = unused(docs, "spans")
    found = docs.withColumn(name, F.arrow_udf(_found, _DDL)("text")).select(*(docs.columns if keep is None else keep), name)
    found = stored(found, "spans")
    scores = span_classifier(found, name)
    accepted = [list(k) for k, p in scores.items() if k[0] < len(BASE) or (p >= least and 1 in k[1:-1])]
    kinds = F.array(*[F.lit(k) for k in KINDS])
    chosen = F.array(*[F.lit("|".join(map(str, k))) for k in accepted]) if accepted else F.array().cast("array<string>")

    def taken(s):
        return F.array_contains(chosen, F.concat_ws("|", *[s[c].cast("string") for c in _KEYS]))

    spans = F.transform(F.array_sort(F.filter(name, taken)), lambda s: F.struct(kinds[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.withColumn(name, spans), name


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in
    ``<EMAIL>``, and ``n_chars``, if there is one, set to the new length."""
    found, name = with_spans(docs)

    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        result = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            parts, at = [], 0
            for s in sorted(found or [], key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= at:
                    parts += [text[at : s["start"]], f"<{s['kind'].upper()}>"]
                at = max(at, s["end"])
            result.append(text and "".join([*parts, text[at:]]))
        return pa.array(result, pa.string())

    has = F.size(name) > 0
    clean = found.filter(~has).select(*docs.columns)
    changed = found.filter(has).withColumn("text", F.arrow_udf(mask, "string")("text", name)).select(*docs.columns)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.union(changed.select(*docs.columns))
