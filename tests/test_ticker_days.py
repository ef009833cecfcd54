"""Zones with a folder per ticker-day: how they are written and listed."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pregao import schemas
from pregao.operators.refine import refine_tagged
from pregao.plans import ingest, lake
from pregao.sources.lake import create_refined_table, read_refined, read_registered, read_table_files, recover_partitions, write_partitioned, write_refined
from pregao.sources.ticker_days import partition_files, zone_files

PARTS = list(schemas.REFINED_PARTITIONS)


def _bars(spark, tickers, days=(1,), close=2.0):
    rows = [(dt.datetime(2025, 3, 1, 10, 0, 0, 123456) + dt.timedelta(d), close, None, 1.0, 1.5, 7, t) for d in days for t in tickers]
    bars = spark.createDataFrame(rows, "Datetime timestamp_ntz, Close double, High double, Low double, Open double, Volume bigint, codigo_acao string")
    return refine_tagged(bars)


def _folders(root):
    return {os.path.relpath(at, root): files for at, _, files in os.walk(root) if any(f.startswith("part-") for f in files)}


def test_folders_are_named_as_spark_names_them(spark, tmp_path):
    # Tickers made up for the test, to hold characters that folder names escape.
    refined = _bars(spark, ["AAAA3", "A/B=C", "a b+c%d", "[x]^{y}", "é\\'\"#*?:\x7f\x01", "", None])
    refined.write.partitionBy(*PARTS).parquet(f"{tmp_path}/spark")
    write_refined(refined, f"{tmp_path}/zone")
    assert set(_folders(f"{tmp_path}/zone")) == set(_folders(f"{tmp_path}/spark"))
    got, want = read_refined(spark, f"{tmp_path}/zone"), read_refined(spark, f"{tmp_path}/spark")
    assert got.count() == 7 and got.exceptAll(want).isEmpty()
    whole = read_refined(spark, f"{tmp_path}/zone", whole=True)
    assert whole.count() == 7 and whole.exceptAll(want).isEmpty()


def test_a_ticker_day_is_one_file_and_nothing_else(spark, tmp_path):
    write_refined(_bars(spark, ["AAAA3", "BBBB4"], (1, 2)), str(tmp_path))
    assert [len(files) for files in _folders(tmp_path).values()] == [1, 1, 1, 1]


def test_days_with_many_tickers_are_listed_in_one_job(spark, tmp_path):
    write_refined(_bars(spark, [f"T{i}" for i in range(33)], range(33)), str(tmp_path))
    spark.sparkContext.setJobGroup("listing", "")
    zone = read_refined(spark, str(tmp_path))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
    spark.sparkContext.setJobGroup("other", "")
    assert len(jobs) <= 1
    assert zone.count() == 33 * 33


def test_many_days_are_listed_in_few_tasks(spark, tmp_path):
    days = 8 * spark.sparkContext.defaultParallelism
    write_refined(_bars(spark, ["AAAA3"], range(days)), str(tmp_path))
    files = zone_files(spark, str(tmp_path), PARTS)
    assert files.rdd.getNumPartitions() <= days // 2
    assert files.count() == days


def test_replacing_changes_only_the_partitions_given(spark, tmp_path):
    root = f"{tmp_path}/zone [1]"
    write_refined(_bars(spark, ["AAAA3", "BBBB4", None]), root)
    write_partitioned(_bars(spark, ["BBBB4", "CCCC5", None], close=3.0), root, PARTS, mode="replace")
    rows = read_refined(spark, root).select(F.col("codigo_acao"), "fechamento").collect()
    assert sorted(map(tuple, rows), key=str) == [("AAAA3", 2.0), ("BBBB4", 3.0), ("CCCC5", 3.0), (None, 3.0)]


def test_an_empty_zone_reads_as_no_rows(spark, tmp_path):
    write_refined(_bars(spark, ["AAAA3"]).where("false"), f"{tmp_path}/zone")
    assert read_refined(spark, f"{tmp_path}/zone").isEmpty()


def _tasks(spark, group, read):
    """What ``read`` returns, and how many tasks Spark ran for it."""
    spark.sparkContext.setJobGroup(group, "")
    result = read()
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(group)]
    spark.sparkContext.setJobGroup("other", "")
    return result, max((tracker.getStageInfo(s).numTasks for j in jobs for s in j.stageIds if tracker.getStageInfo(s)), default=0)


def test_a_catalog_table_is_listed_in_few_tasks(spark, tmp_path):
    write_refined(_bars(spark, [f"T{i}" for i in range(400)]), str(tmp_path))
    create_refined_table(spark, "many_tickers", str(tmp_path))
    recover_partitions(spark, "many_tickers")
    rows, tasks = _tasks(spark, "table", lambda: read_table_files(spark.table("default.many_tickers")))
    assert rows.count() == 400
    assert tasks < 100


def test_a_registered_table_is_read_without_its_unknown_folders(spark, tmp_path):
    # Tickers made up for the test, to hold characters that folder names escape.
    write_refined(_bars(spark, ["A/B=C", "a b+c%d", None]), str(tmp_path))
    create_refined_table(spark, "registered", str(tmp_path))
    recover_partitions(spark, "registered")
    write_refined(_bars(spark, ["LATE3"]), str(tmp_path))
    rows = read_registered(spark, "default.registered", str(tmp_path))
    assert sorted((r.codigo_acao for r in rows.collect()), key=str) == ["A/B=C", None, "a b+c%d"]
    assert rows.exceptAll(spark.table("default.registered")).isEmpty()


def test_all_cores_look_for_touched_folders(spark, tmp_path):
    write_refined(_bars(spark, [f"T{i}" for i in range(400)]), str(tmp_path))
    keys = read_refined(spark, str(tmp_path)).select(*[F.col(p).cast("string").alias(p) for p in PARTS])
    files = partition_files(keys, str(tmp_path))
    assert files.count() == 400
    assert files.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_a_raw_zone_scan_reads_landed_bars_once(spark, monkeypatch):
    time = dt.datetime(2025, 3, 5, 10)
    bars = spark.createDataFrame(
        [(time, 2.0, 3.0, 1.0, 1.5, 7, "AAAA3", time.date())],
        "Datetime timestamp_ntz, Close double, High double, Low double, Open double, Volume bigint, codigo_acao string, run_date date",
    )
    read, read_landed = [], ingest.read_landed
    for module in (ingest, lake):
        monkeypatch.setattr(module, "land_bars", lambda spark, data_dir, root, report_root: ingest.write_landed(bars, root))
    monkeypatch.setattr(ingest, "read_landed", lambda spark, root: read.append(root) or read_landed(spark, root))
    assert [r.Close for r in lake.raw_zone_scan(spark, "").collect()] == [2.0]
    assert not read
