"""Upkeep of the refined zone, and the daily job, on small zones made up here."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pregao import schemas
from pregao.operators.feed import curated_bars, within_days
from pregao.operators.ingest import gate_asof, ranked_files
from pregao.operators.portfolio import bar_coverage, held_prices, return_contributions, value_series
from pregao.operators.refine import refine
from pregao.plans.lake import ingest_and_refine, refined_rows
from pregao.session import unique_table_name, work_dir
from pregao.sources.lake import read_raw_zone, write_partitioned
from pregao.sources.tables import read_table
from tests.support import assert_same_rows, spark_rows

UTC = dt.timezone.utc
DAY = dt.date(2025, 3, 5)


def _bar(ticker: str, hour: int, close: float | None, written: int = 1, day: dt.date = DAY, folder: str | None = None) -> tuple:
    path = f"s3://b/raw/ibov/{folder or ticker}/ano%3D{day.year}/data.parquet"
    at = dt.datetime.combine(day, dt.time(hour))
    return (path, at, close, 3.0, 1.0, 2.0, 10, None, dt.datetime(2025, 4, written, tzinfo=UTC))


def _zone(spark, rows: list[tuple]) -> str:
    root = work_dir(spark, "refined")
    traced = refine(spark.createDataFrame(rows, schemas.RAW_BARS), keep_source=True, extra=("written_at",))
    write_partitioned(traced, root, schemas.REFINED_PARTITIONS)
    return root


def _files(root: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(root.removeprefix("file:")).rglob("*.parquet")}


def test_daily_job_can_be_repeated(spark, data_root):
    lake, table = work_dir(spark, "lake"), unique_table_name("daily")
    first = spark_rows(ingest_and_refine(spark, f"{data_root}/odd", lake, table))
    assert first and spark.table(f"default.{table}").count() == len(first)
    assert_same_rows(spark_rows(ingest_and_refine(spark, f"{data_root}/odd", lake, table)), first)
    assert spark.table(f"default.{table}").count() == len(first)
    report = spark.read.parquet(f"{lake}/ingest_report")
    assert report.count() == read_table(spark, f"{data_root}/odd", "ingest_runs").count()


def test_one_bad_raw_file_among_good_ones_fails(spark):
    root = work_dir(spark, "raw")
    bars = spark.createDataFrame([_bar("ABCD3", 10, None)], schemas.RAW_BARS).drop("file_path", "written_at")
    for i in range(6):
        (bars.drop("Close") if i == 3 else bars).write.parquet(f"{root}/T{i}")
    with pytest.raises(Exception, match="lacks"):
        read_raw_zone(spark, root).count()
    landed = work_dir(spark, "landed")
    table = spark.createDataFrame([_bar("ABCD3", 10, None)], schemas.RAW_BARS)
    table.write.parquet(f"{landed}/raw_bars.parquet")
    assert refined_rows(spark, landed).first().fechamento is None
    table.drop("Volume").write.mode("append").parquet(f"{landed}/raw_bars.parquet")
    with pytest.raises(Exception, match="lacks the required column Volume"):
        refined_rows(spark, landed).collect()


def test_feed_range_reaches_the_scan(spark, data_root, capsys):
    within_days(read_table(spark, f"{data_root}/sf0.001", "bar_feed"), DAY, DAY).explain("formatted")
    pushed = next(x for x in capsys.readouterr().out.splitlines() if "PushedFilters" in x)
    assert "GreaterThanOrEqual(Datetime" in pushed and "LessThanOrEqual(Datetime" in pushed
    assert within_days(read_table(spark, f"{data_root}/sf0.001", "bar_feed"), None, None).count() == 0


def test_gate_sees_a_bar_fetched_at_the_same_instant(spark):
    at = dt.datetime(2025, 3, 5, 23, tzinfo=UTC)
    runs = spark.createDataFrame([(1, at, "I", "schedule", None, 2), (2, at - dt.timedelta(seconds=1), "I", "schedule", None, 2)], schemas.INGEST_RUNS)
    bars = [("QXPR4.SA", "1d", dt.datetime(2025, 3, d, 3, tzinfo=UTC), 1.0, 1.0, 1.0, 1.0, 1, t) for d, t in ((5, at), (4, at - dt.timedelta(days=1)))]
    got = {r.run_id: (r.latest_sentinel_date.day, r.gate_open) for r in gate_asof(runs, spark.createDataFrame(bars, schemas.BAR_FEED)).collect()}
    assert got == {1: (5, True), 2: (4, False)}


def test_level_moves_with_prices_and_not_with_portfolios(spark):
    days = [dt.date(2025, 3, d) for d in (3, 4, 5, 6)]
    members = spark.createDataFrame(
        [("I", days[0], "A", 10), ("I", days[0], "B", 10), ("I", days[2], "B", 500), ("I", days[2], "C", None)], "index_code string, data date, cod string, qty long"
    )
    closes = {"A": (1.0, 2.0, 2.0, 9.0), "B": (3.0, None, 3.0, 6.0)}
    rows = [(f"{t}.SA", day, c) for t, line in closes.items() for day, c in zip(days, line) if c]
    held = held_prices(members, spark.createDataFrame(rows, "symbol string, trade_date date, close double"), spark.createDataFrame([(d,) for d in days], "trade_date date"))
    got = value_series(held).orderBy("trade_date").collect()
    assert [r.level for r in got] == [1.0, 1.25, 1.25, 2.5]
    assert [(r.constituents, r.priced, r.value) for r in got] == [(2, 0, None), (2, 2, 50.0), (2, 1, 1500.0), (2, 1, 3000.0)]
    parts = return_contributions(held).groupBy("trade_date").agg(F.sum("weight"), F.sum("contribution")).orderBy("trade_date").collect()
    assert [tuple(r)[1:] for r in parts] == [(1.0, 0.25), (1.0, 0.0), (1.0, 1.0)]


def test_an_accepted_portfolio_without_constituents_has_a_row(spark):
    accepted = spark.createDataFrame([(1, "I", DAY)], "snapshot_id long, index_code string, data date")
    rows = spark.createDataFrame([], "snapshot_id long, data date, cod string")
    days = spark.createDataFrame([], "symbol string, trade_date date")
    assert [tuple(r)[3:] for r in bar_coverage(accepted, rows, days).collect()] == [(0, 0, None)]


def test_curated_bars_join_spellings_and_keep_sound_revisions(spark):
    at = dt.datetime(2025, 3, 5, 13, tzinfo=UTC)

    def row(symbol: str, seconds: int, close: float, day: int, interval: str = "1h") -> tuple:
        return symbol, interval, at + dt.timedelta(seconds=seconds), close, 3.0, 1.0, 2.0, 10, at + dt.timedelta(days=day)

    rows = [row("ABCD3.SA", 0, 2.0, 0), row(" abcd3.sa", 7, 2.5, 1), row("ABCD3.SA", 0, 99.0, 2), row("ABCD3.SA", 0, 2.0, 3, "5m")]
    bars, aside = curated_bars(spark.createDataFrame(rows, schemas.BAR_FEED))
    assert [(r.symbol, r.bar_time, r.Close) for r in bars.collect()] == [("ABCD3.SA", dt.datetime(2025, 3, 5, 10), 2.5)]
    assert sorted((r.Close, r.reasons) for r in aside.collect()) == [(2.0, ["bad_interval"]), (99.0, ["outside_range"])]


def test_files_in_odd_places_name_their_ticker_and_day(spark):
    paths = {
        "s3://b/raw/ibov/ABCD3/ano%3D2025/mes%3D03/dia%3D05/data.parquet": ("ABCD3", DAY, 2),
        "s3://c/raw/ibov/codigo_acao=ABCD3/ano=2025/mes=03/dia=05/x.parquet": ("ABCD3", DAY, 3),
        "s3://b/raw/ibov/ABCD3-20250305.parquet": ("ABCD3", DAY, 1),
        "s3://b/raw/ibov/ano%3D2025/mes%3D03/dia%3D06/ABCD11.parquet": ("ABCD11", dt.date(2025, 3, 6), 1),
        "s3://b/raw/ibov/ABCD3-20250231.parquet": ("ABCD3", None, None),
        "s3://b/raw/ibov/data.parquet": (None, None, None),
    }
    written = {p: dt.datetime(2025, 4, 9 if "-20250305" in p else 2, tzinfo=UTC) for p in paths}
    files = ranked_files(spark.createDataFrame([(p, t) for p, t in written.items()], "file_path string, written_at timestamp"))
    assert {r.file_path: (r.codigo_acao, r.run_date, r.place) for r in files.collect()} == paths
