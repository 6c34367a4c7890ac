"""The salted shuffle-join path gives the same answers as the broadcast path."""

import pytest

from tallyhouse.operators import joins
from tallyhouse.plans import gold, marts, profiling
from tallyhouse.schemas import GOLD_SCHEMAS
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("tallyhouse.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("tallyhouse.broadcast.maxRows")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("query,sql", [
    (gold.dim_customers, gold.DIM_CUSTOMERS_SQL),
    (gold.fact_sales, gold.FACT_SALES_SQL),
    (marts.sales_by_country_year, marts.SALES_BY_COUNTRY_YEAR_SQL),
    (marts.fact_sales_point_in_time, marts.FACT_SALES_POINT_IN_TIME_SQL),
    (profiling.orphan_sales_by_reason, profiling.ORPHAN_SALES_BY_REASON_SQL),
], ids=["dim_customers", "fact_sales", "sales_by_country_year", "fact_sales_point_in_time",
        "orphan_sales_by_reason"])
def test_salted_joins_match_reference_sql(spark, no_broadcast, query, sql):
    folder = data_dir("odd")
    df = query(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    assert_same(df, folder, sql)


def test_shuffled_lookups_deal_their_rows_out(spark):
    """Few partitions, merged by their size in bytes, would have to sort a lot of rows each."""
    lines, products = spark.range(9).toDF("line"), spark.range(3).toDF("product")
    found = joins.lookup_keys(lines, products, lines["line"], products["product"], ["product"],
                              max_rows=0)
    assert "RepartitionByExpression" in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r["line"] for r in found.filter("product = line").collect()) == [0, 1, 2]
    assert found.count() == 9


def test_marts_look_each_dimension_up_once(spark):
    """Dimension columns come with the keys, by one join for each dimension."""
    df = marts.sales_by_country_year(spark, data_dir("odd"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 2


def test_yearly_growth_builds_the_fact_once(spark):
    """The year before is found among the totals, not by building them again."""
    df = marts.category_yoy_growth(spark, data_dir("odd"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 2


@pytest.mark.parametrize("buckets", [1, 4096])
def test_hot_keys_are_told_from_others_in_their_bucket(spark, monkeypatch, buckets):
    monkeypatch.setattr(joins, "KEY_BUCKETS", buckets)
    keys = [None] * 100 + [7] * 30 + [8] * 9 + list(range(100, 961))
    frame = spark.createDataFrame([(k,) for k in keys], "key int")
    assert joins.hot_keys(frame, "key", 0.01) == [7]
    assert joins.hot_keys(frame, "key", 0.05) == []


def test_rows_meet_customers_before_they_take_product_texts(spark):
    """A shuffle for many customers shouldn't carry the texts of the products."""
    star = gold.StarSchema(
        spark.createDataFrame([], GOLD_SCHEMAS["dim_customers"]),
        spark.createDataFrame([], GOLD_SCHEMAS["dim_products"]),
        spark.createDataFrame([], GOLD_SCHEMAS["fact_sales"]), 0, 0)
    plan = gold.sales_with_names(star)._jdf.queryExecution().analyzed().toString()
    assert plan.rindex("last_name") < plan.rindex("subcategory")
