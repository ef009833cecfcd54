"""Portfolio and ingest jobs against their reference SQL."""

from __future__ import annotations

import pytest

from pregao.plans import ingest, portfolio
from pregao.plans import portfolio_sql as sql
from tests.support import assert_same_rows, duck, spark_rows

CASES = [
    ("portfolio_pages_union", portfolio.portfolio_pages_union, sql.PORTFOLIO_PAGES_UNION_SQL),
    ("snapshot_date_parse", portfolio.snapshot_date_parse, sql.SNAPSHOT_DATE_PARSE_SQL),
    ("snapshot_date_conflicts", portfolio.snapshot_date_conflicts, sql.SNAPSHOT_DATE_CONFLICTS_SQL),
    ("portfolio_snapshot", portfolio.portfolio_snapshot, sql.PORTFOLIO_SNAPSHOT_SQL),
    ("index_weight_history", portfolio.index_weight_history, sql.INDEX_WEIGHT_HISTORY_SQL),
    ("page_fetch_outcome", portfolio.page_fetch_outcome, sql.PAGE_FETCH_OUTCOME_SQL),
    ("run_business_dates", ingest.run_business_dates, sql.RUN_BUSINESS_DATES_SQL),
    ("market_close_gate", ingest.market_close_gate, sql.MARKET_CLOSE_GATE_SQL),
    ("market_close_gate_asof", ingest.market_close_gate_asof, sql.MARKET_CLOSE_GATE_ASOF_SQL),
    ("run_universe", ingest.run_universe, sql.RUN_UNIVERSE_SQL),
    ("tickers_without_bars", ingest.tickers_without_bars, sql.TICKERS_WITHOUT_BARS_SQL),
    ("ingest_report", ingest.ingest_report, sql.INGEST_REPORT_SQL),
    ("raw_path_manifest", ingest.raw_path_manifest, sql.RAW_PATH_MANIFEST_SQL),
    ("daily_ingest", ingest.daily_ingest, sql.DAILY_INGEST_SQL),
    ("missing_ingest_days", ingest.missing_ingest_days, sql.MISSING_INGEST_DAYS_SQL),
    ("portfolio_page_requests", portfolio.portfolio_page_requests, sql.PORTFOLIO_PAGE_REQUESTS_SQL),
    ("snapshot_completeness", portfolio.snapshot_completeness, sql.SNAPSHOT_COMPLETENESS_SQL),
    ("portfolio_changes", portfolio.portfolio_changes, sql.PORTFOLIO_CHANGES_SQL),
    ("constituent_membership_spells", portfolio.constituent_membership_spells, sql.CONSTITUENT_MEMBERSHIP_SPELLS_SQL),
    ("constituent_bar_coverage", portfolio.constituent_bar_coverage, sql.CONSTITUENT_BAR_COVERAGE_SQL),
    ("portfolio_constituent_bars", portfolio.portfolio_constituent_bars, sql.PORTFOLIO_CONSTITUENT_BARS_SQL),
    ("portfolio_market_value", portfolio.portfolio_market_value, sql.PORTFOLIO_MARKET_VALUE_SQL),
    ("return_correlation_pairs", portfolio.return_correlation_pairs, sql.RETURN_CORRELATION_PAIRS_SQL),
    ("index_value_series", portfolio.index_value_series, sql.INDEX_VALUE_SERIES_SQL),
    ("security_master", portfolio.security_master, sql.SECURITY_MASTER_SQL),
    ("index_return_contributions", portfolio.index_return_contributions, sql.INDEX_RETURN_CONTRIBUTIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, query):
    folder = f"{data_root}/{scale}"
    assert_same_rows(spark_rows(job(spark, folder)), duck(folder, query))


def test_json_scan_flags_match_reference_sql(spark, data_root):
    folder = f"{data_root}/odd"
    got = portfolio.portfolio_json_scan(spark, folder).drop("results")
    assert_same_rows(spark_rows(got), duck(folder, sql.PORTFOLIO_JSON_SCAN_SQL))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_gate_disagreements(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = spark_rows(ingest.gate_disagreements(spark, folder))
    assert_same_rows(got, duck(folder, sql.GATE_DISAGREEMENTS_SQL))
