"""Edge cases of the column functions, the refine transform, the zone writers
and the page fetcher, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pregao import schemas
from pregao.functions.parsing import br_decimal, br_whole, header_date
from pregao.functions.paths import UNKNOWN_TICKER, below_root, decode_key, decode_path, path_ticker
from pregao.functions.timefns import exchange_time, local_date
from pregao.operators import feed as feed_ops
from pregao.operators import refine as refine_ops
from pregao.sources.feeds import FetchError, fetch_pages
from pregao.sources.lake import read_raw_zone, read_refined, write_refined
from pregao.sources.portfolio_json import is_json, parse_body

UTC = dt.timezone.utc


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "path,decoded",
    [("a+b%3D1", "a+b=1"), ("100%", "100%"), ("%253D", "%3D"), ("x%20y", "x y")],
)
def test_decode_path_once(spark, path, decoded):
    assert _one(spark, decode_path, path) == decoded


@pytest.mark.parametrize(
    "path,ticker",
    [
        ("s3://b/raw/ibov/ALOS3/ano=2025/data.parquet", "ALOS3"),
        ("s3://b/raw/ibov/codigo_acao=ALOS3/ano=2025/mes=10/dia=14/data.parquet", "ALOS3"),
        ("s3://b/data.parquet", UNKNOWN_TICKER),
        ("s3://b/raw/ibov/data.parquet", UNKNOWN_TICKER),
        ("s3://b/raw/ibov/ano=2025/ALOS3.parquet", UNKNOWN_TICKER),
        ("s3://b/raw/ibov/alos3/ano=2025/x.parquet", "alos3"),
    ],
)
def test_path_ticker(spark, path, ticker):
    assert _one(spark, lambda c: path_ticker(decode_path(c)), path) == ticker


@pytest.mark.parametrize(
    "text,expected",
    [
        ("4/1/25", dt.date(2025, 1, 4)),
        ("14/10/68", dt.date(2068, 10, 14)),
        ("14/10/69", dt.date(1969, 10, 14)),
        ("31/02/25", None),
        ("14/10/2025", None),
        ("", None),
        (None, None),
        (" 4/1/25", None),
    ],
)
def test_header_date(spark, text, expected):
    assert _one(spark, header_date, text) == expected


@pytest.mark.parametrize(
    "text,weight,qty",
    [("4,919", 4.919, None), ("1.014.935.143", 1014935143.0, 1014935143), ("12", 12.0, 12), ("1,2,3", None, None)],
)
def test_brazilian_numbers(spark, text, weight, qty):
    got = _one(spark, br_decimal, text)
    assert got is None if weight is None else got == pytest.approx(weight)
    assert _one(spark, br_whole, text) == qty


def test_business_date_in_manaus(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2025, 10, 15, 3, 59, 59, tzinfo=UTC),), (dt.datetime(2025, 10, 15, 4, 0, 0, tzinfo=UTC),)],
        "t timestamp",
    )
    got = [r[0] for r in rows.select(local_date(F.col("t"), "America/Manaus")).collect()]
    assert got == [dt.date(2025, 10, 14), dt.date(2025, 10, 15)]


def test_exchange_time_truncates_to_millis(spark):
    rows = spark.createDataFrame([(dt.datetime(2025, 10, 14, 13, 0, 0, 123999, tzinfo=UTC),)], "t timestamp")
    got = rows.select(exchange_time(F.col("t"))).first()[0]
    assert got == dt.datetime(2025, 10, 14, 10, 0, 0, 123000)


def _raw_rows(spark, path="s3://b/raw/ibov/ALOS3/ano%3D2025/mes%3D10/dia%3D14/data.parquet"):
    d = dt.datetime
    rows = [
        (path, d(2025, 10, 14, 13), 24.5, 24.75, 23.75, 24.0, 1000, 0, d(2025, 10, 14, 23, tzinfo=UTC)),
        (path, d(2025, 10, 14, 14), 24.25, 24.5, 24.0, 24.5, 0, 1, d(2025, 10, 14, 23, tzinfo=UTC)),
        (path, d(2025, 10, 14, 15), 24.0, 24.25, 24.0, None, 300, 2, d(2025, 10, 14, 23, tzinfo=UTC)),
    ]
    return spark.createDataFrame(rows, schemas.RAW_BARS)


def test_golden_refine(spark):
    got = [tuple(r) for r in refine_ops.refine(_raw_rows(spark)).collect()]
    d = dt.datetime
    assert got == [
        (d(2025, 10, 14, 13), 24.0, 24.5, 24.75, 23.75, 1000, 0.5, "ALOS3", 2025, "10", "14"),
        (d(2025, 10, 14, 14), 24.5, 24.25, 24.5, 24.0, 0, -0.25, "ALOS3", 2025, "10", "14"),
        (d(2025, 10, 14, 15), None, 24.0, 24.25, 24.0, 300, None, "ALOS3", 2025, "10", "14"),
    ]


def test_refine_requires_close(spark):
    raw = _raw_rows(spark).drop("Close")
    with pytest.raises(refine_ops.MissingColumnError):
        refine_ops.refine(raw)


def test_bar_summary_example(spark):
    d = dt.datetime(2025, 10, 14, 13)
    rows = spark.createDataFrame(
        [(d, 10.0, 1), (d, 20.0, 2), (d, None, 3)], "data_fechamento timestamp_ntz, preco_abertura double, volume_dia bigint"
    )
    got = refine_ops.bar_summary(rows).first()
    assert got["volume_total_sumarizado"] == 6 and got["preco_medio_abertura"] == 15.0


def test_append_doubles_and_replace_does_not(spark):
    root = tempfile.mkdtemp(prefix="refined-")
    refined = refine_ops.refine(_raw_rows(spark))
    other = refine_ops.refine(_raw_rows(spark, "s3://b/raw/ibov/PETR4/ano%3D2025/mes%3D10/dia%3D14/data.parquet"))
    write_refined(refined.unionByName(other), root)
    write_refined(refined, root)
    assert read_refined(spark, root).where("codigo_acao = 'ALOS3'").count() == 6
    write_refined(refined, root, mode="replace")
    write_refined(refined, root, mode="replace")
    zone = read_refined(spark, root)
    assert zone.where("codigo_acao = 'ALOS3'").count() == 3
    assert zone.where("codigo_acao = 'PETR4'").count() == 3
    assert zone.where("mes = '10' AND dia = '14'").count() == 6


def test_raw_zone_reader_needs_close(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    bars = _raw_rows(spark).drop("file_path", "written_at")
    bars.write.parquet(os.path.join(root, "raw", "ibov", "ALOS3", "ano=2025", "mes=10", "dia=14"))
    got = read_raw_zone(spark, root)
    assert got.count() == 3
    assert got.select(path_ticker(below_root(decode_path(F.col("file_path")), root))).distinct().first()[0] == "ALOS3"
    broken = tempfile.mkdtemp(prefix="raw-")
    bars.drop("Close").write.parquet(os.path.join(broken, "raw", "ibov", "ALOS3"))
    with pytest.raises(refine_ops.MissingColumnError):
        read_raw_zone(spark, broken)


def test_latest_revision_order(spark):
    t = dt.datetime(2025, 10, 14, 13, tzinfo=UTC)
    late = dt.datetime(2025, 10, 15, tzinfo=UTC)
    rows = [
        ("QXPR4.SA", "1h", t, 1.0, 1.0, 1.0, 1.0, 10, t),
        ("QXPR4.SA", "1h", t, 2.0, 2.0, 2.0, 2.0, None, late),
        ("QXPR4.SA", "1h", t, 3.0, 3.0, 3.0, 3.0, 5, late),
        ("QXPR4.SA", "1h", t, 3.0, 3.0, 3.0, 3.0, 5, late),
    ]
    feed = spark.createDataFrame(rows, schemas.BAR_FEED)
    got = feed_ops.latest(feed).first()
    assert (got["Close"], got["Volume"], got["copies"], got["first_fetched_at"]) == (3.0, 5, 4, t.replace(tzinfo=None))


def _requests(spark):
    return spark.createDataFrame([Row(snapshot_id=1, page_number=1, encoded="e30=")])


def test_fetch_recovers_after_four_failures(spark):
    def flaky(row, attempt):
        return (503, "busy") if attempt < 5 else (200, '{"page":{}}')

    got = fetch_pages(_requests(spark), flaky, wait_seconds=0).first()
    assert (got["attempts"], got["http_status"]) == (5, 200)


def test_fetch_raises_after_five_failures(spark):
    def down(row, attempt):
        return None, None

    with pytest.raises(Exception, match="failed after 5 attempts"):
        fetch_pages(_requests(spark), down, wait_seconds=0).collect()
    assert issubclass(FetchError, RuntimeError)


def test_fetched_pages_are_handed_over_a_few_at_a_time():
    # Pages made up for the test; Spark is not needed to see what a task holds.
    class Requests:
        schema = StructType([StructField("page_number", IntegerType())])

        def mapInPandas(self, run, schema):
            return run(iter([pd.DataFrame({"page_number": range(250)})]))

    asked = []
    parts = fetch_pages(Requests(), lambda row, attempt: (200, str(asked.append(row) or 1)), wait_seconds=0)
    assert len(next(parts)) == len(asked) == 100
    assert [len(p) for p in parts] == [100, 50]


def test_trailing_line_break_is_not_whole_text(spark):
    assert _one(spark, header_date, "4/1/25\n") is None
    assert _one(spark, br_whole, "12\n") is None
    bars = spark.createDataFrame(
        [("ABCD3.SA\n", 10.0, 11.0, 9.0, 10.5, 100), ("ABCD3.SA", 10.0, 11.0, 9.0, 10.5, 100)],
        "symbol string, Open double, High double, Low double, Close double, Volume long",
    )
    flagged = bars.select("symbol", feed_ops.validation_reasons().alias("r"))
    assert {r["symbol"]: r["r"] for r in flagged.collect()} == {"ABCD3.SA\n": ["bad_symbol"], "ABCD3.SA": []}


def test_reconcile_names_a_price_missing_on_one_side(spark):
    t = dt.datetime(2025, 10, 14, 13, tzinfo=UTC)
    day = dt.datetime(2025, 10, 14, 3, tzinfo=UTC)
    feed = spark.createDataFrame(
        [("ABCD3.SA", "1h", t, 2.0, 3.0, 1.0, 2.0, 5, t), ("ABCD3.SA", "1d", day, None, 3.0, 1.0, 2.0, 5, t)], schemas.BAR_FEED
    )
    row = feed_ops.daily_bar_reconcile(feed).first()
    assert (row.status, row.diffs) == ("mismatch", ["close"])


def test_return_after_a_zero_close_is_null(spark):
    daily = spark.createDataFrame(
        [("ABCD3", dt.date(2025, 1, 2), 0.0), ("ABCD3", dt.date(2025, 1, 3), 2.0)], "symbol string, trade_date date, close double"
    )
    assert [r.ret for r in feed_ops.daily_returns(daily).orderBy("trade_date").collect()] == [None, None]


def test_key_with_a_stray_percent_is_kept(spark):
    keys = spark.createDataFrame([("a%zz/b%3D1+c",)], "key string")
    assert keys.select(decode_key(F.col("key"))).first()[0] == "a%zz/b=1 c"


@pytest.mark.parametrize(
    "text,whole",
    [
        ('{"page": {}}', True),
        (' {"a": [1, 2]}\n', True),
        ("null", True),
        ('{"page": {}, "page": {}}', True),
        ('{"page": {}},true] x', False),
        ("{'page': {}}", False),
        ('{"page": {}} xyz', False),
        ('{"page": {}} {}', False),
        ('{"page": {}}, 1', False),
        ('{"page": {}}] {}', False),
        ('{"page": {', False),
        ("", False),
        (None, False),
    ],
)
def test_json_is_judged_as_a_whole(spark, text, whole):
    assert _one(spark, is_json, text) is whole


def test_numbers_in_text_fields_stay_as_written(spark):
    body = '{"page": {"totalPages": 2}, "results": [{"cod": "A \\"part\\": 7", "part": 1.50, "theoricalQty" : 10000000000000000000000}]}'
    got = _one(spark, parse_body, body)
    assert got.page.totalPages == 2
    assert [(r.cod, r.part, r.theoricalQty) for r in got.results] == [('A "part": 7', "1.50", "1" + "0" * 22)]
