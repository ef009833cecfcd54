"""Raw-zone and refine jobs against their reference SQL."""

from __future__ import annotations

import pytest

from pregao.plans import lake, lake_sql
from tests.support import assert_same_rows, duck, spark_rows


@pytest.mark.parametrize("name,job,sql", [
    ("refine_and_lookup", lake.refine_and_lookup, lake_sql.REFINE_AND_LOOKUP_SQL),
    ("catalog_register", lake.catalog_register, lake_sql.CATALOG_REGISTER_SQL),
])
def test_catalog_jobs_match_reference_sql(spark, data_root, name, job, sql):
    folder = f"{data_root}/sf0.001"
    assert_same_rows(spark_rows(job(spark, folder)), duck(folder, sql))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refined_daily_bars(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = spark_rows(lake.refined_daily_bars(spark, folder))
    assert_same_rows(got, duck(folder, lake_sql.REFINED_DAILY_BARS_SQL))
