"""State that lasts between runs: commits, builds, keys and ingested extracts."""

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators.graph import connected_components
from tallyhouse.plans import customers
from tallyhouse.schemas import FEEDS, SALES
from tallyhouse.sources.storage import Warehouse
from tallyhouse.streaming import IngestPaths, ingested_sales, run_sales_ingest
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def copied_feeds(spark, folder, **changed):
    """A folder with all feeds; ``changed`` gives replacements by name."""
    for feed in FEEDS:
        df = changed.get(feed.name, spark.read.parquet(f"{SMALL}/{feed.name}.parquet"))
        df.write.mode("overwrite").parquet(f"{folder}/{feed.name}.parquet")


def test_jobs_that_publish_together_keep_every_commit(spark, warehouse):
    wh = Warehouse(spark)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: wh.commit(f"s{i % 2}", f"{i:02d}", {"t": str(i)}), range(12)))
    for i in range(12):
        assert wh.latest(f"s{i % 2}", f"{i:02d}").tables == {"t": str(i)}
    assert wh.latest("s1").snapshot in {f"{i:02d}" for i in range(1, 12, 2)}


def test_loads_at_once_give_each_customer_one_key(spark, warehouse):
    wh = Warehouse(spark)
    loads = [spark.range(i * 10, i * 10 + 20).withColumnRenamed("id", "cst_id") for i in range(3)]
    with ThreadPoolExecutor(3) as pool:
        seen = [df.collect() for df in pool.map(
            lambda load: customers.assign_stable_keys(spark, load, wh), loads)]
    keys = dict(max(seen, key=len))
    assert sorted(keys) == list(range(40)) and sorted(keys.values()) == list(range(1, 41))
    assert all(keys[customer] == key for rows in seen for customer, key in rows)


def test_an_update_builds_again_after_another_job_has_published(spark, warehouse):
    wh = Warehouse(spark)
    bases = []

    def build(newest, snapshot):
        bases.append(newest and newest.tables["t"])
        if len(bases) == 1:
            wh.update("s", lambda *_: {"t": "other"})
        return {"t": "own"}

    assert wh.update("s", build).tables == {"t": "own"}
    assert bases == [None, "other"]
    assert wh.latest("s").tables == {"t": "own"} and wh.commits().count() == 2


def test_a_build_after_a_finished_one_loads_new_data(spark, warehouse, tmp_path):
    folder = str(tmp_path / "feeds")
    copied_feeds(spark, folder)
    jobs.build_warehouse(spark, folder)
    sales = spark.read.parquet(f"{SMALL}/crm_sales_details.parquet").limit(100)
    copied_feeds(spark, folder, crm_sales_details=sales)
    jobs.build_warehouse(spark, folder)
    assert Warehouse(spark).table("bronze", SALES.name).count() <= 100
    assert Warehouse(spark).table("warehouse", "gold.fact_sales").count() <= 100 * 3


def test_customer_keys_stay_when_an_older_customer_arrives(spark, warehouse, tmp_path):
    folder = str(tmp_path / "feeds")
    every = spark.read.parquet(f"{SMALL}/crm_cust_info.parquet").filter("cst_id is not null")
    oldest = every.orderBy("cst_create_date", "cst_id").filter(
        "cst_create_date is not null").first()["cst_id"]
    copied_feeds(spark, folder, crm_cust_info=every.filter(F.col("cst_id") != oldest))
    keys = lambda: {r["customer_id"]: r["customer_key"] for r in customers.stable_customer_keys(
        spark, folder).collect()}
    before = keys()
    copied_feeds(spark, folder, crm_cust_info=every)
    after = keys()
    assert after.pop(oldest) == max(before.values()) + 1
    assert after == before


def test_an_extract_in_parts_keeps_all_its_lines(spark, tmp_path):
    paths = IngestPaths(*(str(tmp_path / n) for n in ("landing", "table", "quarantine", "check")))
    # Made-up lines; the last two differ only in which date is missing.
    lines = [(f"SO{i}", "P-1", 1, 20240101, None, None, 10, 1, 10, "a.csv") for i in range(3)]
    lines += [("SO9", "P-1", 1, 20240101, 20240102, None, 10, 1, 10, "a.csv"),
              ("SO9", "P-1", 1, 20240101, None, 20240102, 10, 1, 10, "a.csv")]
    for part in (lines[:2], lines[1:], lines):
        spark.createDataFrame(part, SALES.schema).coalesce(1).write.mode("append").partitionBy(
            "src_file").parquet(paths.landing)
        run_sales_ingest(spark, paths)
    assert ingested_sales(spark, paths).count() == len(lines)
    assert len(os.listdir(paths.table)) >= 3


def test_long_chains_are_one_component(spark):
    n = 700
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(spark.range(n + 1), edges)
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(0, n), (n, 1)}
