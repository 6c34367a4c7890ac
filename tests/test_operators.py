"""Operator properties and physical plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.money import repair_amount, repair_price
from tallyhouse.operators.aggregates import equal_groups
from tallyhouse.operators.joins import lookup_keys
from tallyhouse.operators.keys import surrogate_key
from tallyhouse.plans import gold, marts, silver
from tests.conftest import data_dir
from tests.oracle import normalized


@pytest.mark.parametrize("partitions", [None, 1, 3, 8, 50])
def test_surrogate_key_is_dense_and_ordered(spark, partitions):
    # Made-up rows with duplicates and NULLs to cover ties and NULL ordering.
    rows = [(i % 7 if i % 5 else None, f"k{i % 3}") for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string")
    keyed, n = surrogate_key(df, "key", [F.col("a").asc_nulls_first(),
                                         F.col("b").asc_nulls_first()], partitions)
    got = sorted((r["key"], r["a"], r["b"]) for r in keyed.collect())
    assert n == 200 and [k for k, _, _ in got] == list(range(1, 201))
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [(a, b) for _, a, b in got] == expected


def test_surrogate_key_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    keyed, n = surrogate_key(df, "key", [F.col("a").asc()])
    assert n == 0 and keyed.count() == 0


@pytest.mark.parametrize("groups,total", [(5, 23), (5, 3), (4, 40)])
def test_equal_groups_match_ntile(spark, groups, total):
    df = spark.createDataFrame([(i, i % 4) for i in range(total)], "id int, v int")
    got = {r["id"]: r["g"] for r in equal_groups(df, F.col("v"), F.col("id"), groups, "g")
           .collect()}
    order = sorted(range(total), key=lambda i: (i % 4, i))
    base, extra = divmod(total, groups)
    sizes = [base + 1] * extra + [base] * (groups - extra)
    expected, pos = {}, 0
    for g, size in enumerate(sizes, start=1):
        for i in order[pos:pos + size]:
            expected[i] = g
        pos += size
    assert got == expected


def test_salted_lookup_equals_broadcast_lookup(spark):
    # Made-up skewed facts: key 1 holds most rows, some keys are NULL or unknown.
    facts = spark.createDataFrame(
        [(i, 1 if i % 3 else (None if i % 7 == 0 else i % 11)) for i in range(3000)],
        "line int, k int")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(10)] + [(1, "dup")],
                                "k int, v string")
    broadcast = lookup_keys(facts, dim, F.col("k"), F.col("k"), ["v"], max_rows=100)
    salted = lookup_keys(facts, dim, F.col("k"), F.col("k"), ["v"], max_rows=0)
    assert normalized(broadcast.collect()) == normalized(salted.collect())
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan or "SortMergeJoin" in plan


def test_repairs_follow_the_worked_examples(spark):
    cases = [((None, 2, 50), (100.0, 50.0)), ((90, 2, 50), (100.0, 45.0)),
             ((0, 2, 50), (100.0, 0.0)), ((-100, 2, 50), (100.0, -50.0)),
             ((101, 2, None), (101.0, 50.0)), ((100, 2, 0), (0.0, 0.0)),
             ((100, 0, 50), (0.0, 50.0))]
    df = spark.createDataFrame([c for c, _ in cases], "s int, q int, p int")
    got = [(r[0], r[1]) for r in df.select(repair_amount("s", "q", "p"),
                                           repair_price("s", "q", "p")).collect()]
    assert got == [want for _, want in cases]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_avoid_single_partition_windows(spark):
    folder = data_dir("sf0.001")
    star = gold.star_from_feeds(spark, folder)
    for df in (star.fact_sales, star.dim_customers, star.dim_products,
               marts.sales_by_month_category(spark, folder), marts.rfm_scores(spark, folder)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
        assert "SinglePartition" not in plan


def test_sales_cleansing_is_narrow_and_pruned(spark):
    df = silver.silver_sales(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "Exchange" not in plan
    narrow = silver.silver_sales(spark, data_dir("sf0.001")).select("sls_ord_num")
    scan = _plan(narrow)
    assert "src_file" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_fact_keeps_every_line_when_checks_pass(spark):
    folder = data_dir("sf0.001")
    sales = silver.silver_sales(spark, folder).count()
    assert gold.fact_sales(spark, folder).count() >= sales


def test_dates_parse_only_real_eight_digit_values(spark):
    from tallyhouse.functions.dates import parse_int_date
    vals = [20240229, 20230229, 20241301, 2010123, 0, -20240101, None, 10000101, 99991231]
    df = spark.createDataFrame([(v,) for v in vals], "d int")
    got = [r[0] for r in df.select(parse_int_date("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None,
                   dt.date(1000, 1, 1), dt.date(9999, 12, 31)]


@pytest.mark.parametrize("max_rows", [100_000, 0])
def test_skew_safe_enrichment_equals_a_plain_left_join(spark, max_rows):
    from tallyhouse.operators.joins import enrich_left_skewed
    # Made-up rows: key "J" is a junk key holding most lookup rows; NULL keys on both sides.
    base = spark.createDataFrame([(i, ["J", "A", "B", None, "Z"][i % 5]) for i in range(50)],
                                 "id int, k string")
    lookup = spark.createDataFrame(
        [("J", i) for i in range(400)] + [("A", 1), ("A", 2), ("B", 3), (None, 4)],
        "lk string, v int")
    got = enrich_left_skewed(base, lookup, F.col("k"), F.col("lk"), max_rows=max_rows)
    want = base.join(lookup, base["k"] == lookup["lk"], "left")
    assert normalized(got.collect()) == normalized(want.collect())
