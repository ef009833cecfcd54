"""Secrets in texts, with weak parts counted only where they complete a set.

An assigned password, an access identifier or a long hex string stands for
itself. A random-looking string, an identifier without its known prefix or an
endpoint does not: it is reported only if complementary parts lie near it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.tables import stored

BASE = ("assign", "access", "hex")
WEAK = ("identifier", "random", "endpoint")
KINDS = BASE + WEAK
#: What each kind can be in a set of credentials.
PARTS = {"assign": "secret", "access": "id", "hex": "secret", "identifier": "id", "random": "secret", "endpoint": "endpoint"}

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}+(?![A-Za-z0-9+/_=-])")
_IDENTIFIER = re.compile(r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{16,32}(?![A-Za-z0-9])")
_ENDPOINT = re.compile(r"(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|ftp)://[^\s\"'<>]{4,}+|(?<![\w.-])[\w-]{1,63}+(?:\.[\w-]{1,63}+)++:[0-9]{2,5}(?![\w.])")


def parts(text: str) -> list[tuple[int, int, int]]:
    """All spans: kind, start, end. Weak ones that touch a strong one are left out."""
    strong = [(0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    strong += [(1, *m.span()) for m in _ACCESS.finditer(text)]
    strong += [(2, *m.span()) for m in _HEX.finditer(text)]
    weak = [(3, *m.span()) for m in _IDENTIFIER.finditer(text)]
    for m in _RANDOM.finditer(text):
        value = m.group()
        if any(c.isdigit() for c in value) and any(c.islower() for c in value) and any(c.isupper() for c in value):
            weak.append((4, *m.span()))
    if ":" in text:
        weak += [(5, *m.span()) for m in _ENDPOINT.finditer(text)]
    taken = bytearray(len(text))
    for _, start, end in strong:
        taken[start:end] = b"\1" * (end - start)
    return strong + [w for w in weak if taken.find(1, w[1], w[2]) < 0]


def _parts(texts: pa.Array) -> pa.Array:
    rows = [parts(x.as_py() or "") for x in texts]
    flat = np.array([r for row in rows for r in row], np.int32).reshape(-1, 3)
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], ["kind", "start", "end"]))


def secret_spans(docs: DataFrame, scope: int = 400) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind, start, end`` in code points, by start
    and kind) of every document.

    A weak part is linked to parts of another role with at most ``scope``
    characters between them, however long the parts are: an identifier or endpoint needs a secret, a random string
    needs an identifier or endpoint. Two weak parts may complete each other.
    Texts that are null or hold nothing have an empty array; rows that share a
    ``doc_id`` are searched one by one and linked as one text.
    """
    find = F.arrow_udf(_parts, "array<struct<kind:int,start:int,end:int>>")
    found = stored(docs.select("doc_id", find("text").alias("parts")), "credentials")

    role = F.array(*[F.lit(PARTS[k]) for k in KINDS])[F.col("kind")]
    places = found.select("doc_id", F.inline("parts")).withColumn("role", role)
    places = places.withColumn("edge", F.explode(F.array("start", "end"))).withColumn("cell", F.floor(F.col("edge") / scope))
    weak = places.filter(F.col("kind") >= len(BASE))
    near = weak.withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)))
    spread = places.groupBy("doc_id", "cell", "role").agg(F.collect_set("edge").alias("edges"))
    completes = (F.col("w.role") == "secret") != (F.col("o.role") == "secret")
    close = F.exists("o.edges", lambda e: F.abs(e - F.col("w.edge")) <= scope)
    linked = (
        near.alias("w")
        .join(spread.alias("o"), (F.col("w.doc_id") == F.col("o.doc_id")) & (F.col("w.cell") == F.col("o.cell")) & completes & close, "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("kind", "start", "end")).alias("linked"))
    )
    chosen = F.filter("parts", lambda p: (p["kind"] < len(BASE)) | F.coalesce(F.array_contains("linked", p), F.lit(False)))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(F.transform(chosen, lambda p: F.struct(p["start"], p["kind"], p["end"])))
    spans = F.transform(ordered, lambda p: F.struct(kinds[p["kind"]].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    return found.join(linked, "doc_id", "left").select("doc_id", spans.alias("spans"))
