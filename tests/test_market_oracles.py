"""Bar-feed jobs against their reference SQL, at the smaller scales."""

from __future__ import annotations

import pytest

from pregao.plans import market, market_sql
from tests.support import assert_same_rows, duck, spark_rows

CASES = [
    ("bar_feed_latest", market.bar_feed_latest, market_sql.BAR_FEED_LATEST_SQL),
    ("bar_feed_normalize", market.bar_feed_normalize, market_sql.BAR_FEED_NORMALIZE_SQL),
    ("daily_ohlcv_rollup", market.daily_ohlcv_rollup, market_sql.DAILY_OHLCV_ROLLUP_SQL),
    ("weekly_ohlcv_rollup", market.weekly_ohlcv_rollup, market_sql.WEEKLY_OHLCV_ROLLUP_SQL),
    ("daily_returns", market.daily_returns, market_sql.DAILY_RETURNS_SQL),
    ("rolling_volatility", market.rolling_volatility, market_sql.ROLLING_VOLATILITY_SQL),
    ("moving_average_close", market.moving_average_close, market_sql.MOVING_AVERAGE_CLOSE_SQL),
    ("top_movers_daily", market.top_movers_daily, market_sql.TOP_MOVERS_DAILY_SQL),
    ("hourly_volume_profile", market.hourly_volume_profile, market_sql.HOURLY_VOLUME_PROFILE_SQL),
    ("latest_session", market.latest_session, market_sql.LATEST_SESSION_SQL),
    ("feed_symbol_anomalies", market.feed_symbol_anomalies, market_sql.FEED_SYMBOL_ANOMALIES_SQL),
    ("late_bar_report", market.late_bar_report, market_sql.LATE_BAR_REPORT_SQL),
    ("intraday_gap_report", market.intraday_gap_report, market_sql.INTRADAY_GAP_REPORT_SQL),
    ("bar_revision_audit", market.bar_revision_audit, market_sql.BAR_REVISION_AUDIT_SQL),
    ("bar_validation_quarantine", market.bar_validation_quarantine, market_sql.BAR_VALIDATION_QUARANTINE_SQL),
    ("trading_calendar", market.trading_calendar, market_sql.TRADING_CALENDAR_SQL),
    ("sentinel_publication_delay", market.sentinel_publication_delay, market_sql.SENTINEL_PUBLICATION_DELAY_SQL),
    ("daily_bar_reconcile", market.daily_bar_reconcile, market_sql.DAILY_BAR_RECONCILE_SQL),
    ("approx_heavy_symbols", market.approx_heavy_symbols, market_sql.APPROX_HEAVY_SYMBOLS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same_rows(spark_rows(job(spark, folder)), duck(folder, sql))
