"""Write jobs: Bronze load with quarantine, refresh, resumable build."""

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import bronze, checks, gold
from tallyhouse.schemas import FEEDS, GOLD_SCHEMAS, SILVER_SCHEMAS
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.storage import Warehouse
from tallyhouse.sources.widths import rejected
from tests.conftest import data_dir
from tests.oracle import assert_same, normalized

SMALL = data_dir("sf0.001")


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_load_bronze_counts_and_tables(spark, warehouse):
    report = jobs.load_bronze(spark, SMALL)
    assert_same(report, SMALL, jobs.LOAD_BRONZE_SQL)
    wh = Warehouse(spark)
    for feed in FEEDS:
        assert rows(wh.table("bronze", feed.name)) == rows(
            bronze.bronze_table(spark, SMALL, feed))
    assert rows(wh.table("bronze", "load_rejects")) == rows(bronze.load_rejects(spark, SMALL))


def test_load_bronze_keeps_over_wide_rows_apart(spark, warehouse):
    jobs.load_bronze(spark, data_dir("odd"))
    wh = Warehouse(spark)
    for feed in FEEDS:
        accepted = wh.latest("bronze").tables[feed.name]
        over_wide = accepted.replace(f"/{feed.name}/", f"/{feed.name}_overwide/")
        assert rows(spark.read.schema(feed.schema).parquet(over_wide)) == rows(
            rejected(read_feed(spark, data_dir("odd"), feed), feed))


def test_too_many_rejects_keeps_previous_bronze(spark, warehouse):
    jobs.load_bronze(spark, SMALL)
    wh = Warehouse(spark)
    before = wh.latest("bronze")
    with pytest.raises(jobs.TooManyRejects):
        jobs.load_bronze(spark, data_dir("odd"), max_rejects=0)
    assert wh.latest("bronze").snapshot == before.snapshot


def test_refresh_is_repeatable(spark, warehouse):
    first = jobs.refresh_warehouse(spark, SMALL)
    assert_same(first, SMALL, jobs.REFRESH_WAREHOUSE_SQL)
    wh = Warehouse(spark)
    tables = {n: rows(wh.table("warehouse", n)) for n in wh.latest("warehouse").tables}
    jobs.refresh_warehouse(spark, SMALL)
    again = {n: rows(wh.table("warehouse", n)) for n in wh.latest("warehouse").tables}
    assert tables == again
    assert_same(wh.table("warehouse", "gold.fact_sales"), SMALL, gold.FACT_SALES_SQL)
    for name, schema in GOLD_SCHEMAS.items():
        assert spark.table(f"gold_{name}").schema == schema
    for name, schema in SILVER_SCHEMAS.items():
        assert spark.table(f"silver_{name}").schema == schema


def test_build_resumes_after_stop(spark, warehouse):
    stopped = jobs.build_warehouse(spark, SMALL, run_id="r1", stop_after="refresh_warehouse")
    assert stopped.count() == 0
    resumed = jobs.build_warehouse(spark, SMALL, run_id="r1")
    straight = jobs.build_warehouse(spark, SMALL, run_id="r2")
    assert rows(resumed) == rows(straight)
    assert_same(resumed, SMALL, checks.QUALITY_REPORT_SQL)
    wh = Warehouse(spark)
    kept = wh.latest("checks")
    assert set(kept.tables) == set(checks.CHECK_NAMES)
    assert wh.table("checks", "check_product_fk").filter(
        F.col("product_key").isNotNull()).count() == 0


def test_marts_over_the_published_star(spark, warehouse):
    from tallyhouse.plans import marts
    from tallyhouse.plans.gold import star_from_warehouse
    jobs.refresh_warehouse(spark, SMALL)
    star = star_from_warehouse(spark)
    assert_same(marts.monthly_category_sales(star), SMALL, marts.SALES_BY_MONTH_CATEGORY_SQL)
    assert_same(marts.rfm(star), SMALL, marts.RFM_SCORES_SQL)
