"""Column functions against plain-Python versions over generated inputs,
evaluated in one DataFrame per property so Spark runs once."""

from __future__ import annotations

import datetime as dt
import re
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pregao.functions.parsing import header_date
from pregao.functions.paths import decode_path

PATH_CHARS = st.text(alphabet="ab/=+%0123456789ACDFz ", min_size=0, max_size=24)
DATE_TEXT = st.one_of(
    st.builds(lambda d, m, y: f"{d}/{m}/{y}", st.integers(0, 40), st.integers(0, 14), st.integers(0, 120)),
    st.text(alphabet="0123456789/ ", max_size=10),
)


def _python_header_date(text: str):
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%d/%m/%y").date()
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(PATH_CHARS, min_size=1, max_size=60))
def test_decode_path_is_a_single_unquote(spark, paths):
    rows = spark.createDataFrame([(p,) for p in paths], "p string").select("p", decode_path(F.col("p")).alias("d"))
    for r in rows.collect():
        assert r["d"] == urllib.parse.unquote(r["p"], errors="replace"), r["p"]


@settings(max_examples=5, deadline=None)
@given(st.lists(DATE_TEXT, min_size=1, max_size=80))
def test_header_date_matches_strptime(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", header_date(F.col("t")).alias("d"))
    for r in rows.collect():
        assert r["d"] == _python_header_date(r["t"]), r["t"]
