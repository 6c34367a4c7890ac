"""Warehouse jobs: Bronze load, Silver/Gold refresh and the resumable build.

These are the only functions (besides :mod:`tallyhouse.streaming`) that write.
Each publishes through :class:`tallyhouse.sources.storage.Warehouse`, so a
job that fails part-way leaves the previously published tables in place and a
rerun on the same input publishes identical tables.
"""

from __future__ import annotations

import hashlib
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.plans.checks import (
    QUALITY_REPORT_SQL, keep_check_rows, run_checks, summarize_checks)
from tallyhouse.plans.gold import (
    GOLD_TABLES_SQL, StarSchema, build_dim_customers, build_dim_products, build_fact_sales,
    sales_with_names, star_from_warehouse)
from tallyhouse.plans.silver import silver_frames
from tallyhouse.operators.projections import conform_schema
from tallyhouse.schemas import (
    CATEGORIES, CSV_LAYOUT, CUSTOMERS, DEMOGRAPHICS, FEEDS, GOLD_SCHEMAS, LOCATIONS, PRODUCTS,
    SALES, SILVER_SCHEMAS, Feed)
from tallyhouse.sources.feeds import read_feed, read_feed_csv
from tallyhouse.sources.storage import Warehouse, new_snapshot_id
from tallyhouse.sources.widths import (
    accepted, fits_widths, rejected, route_rows, width_violations)

BRONZE = "bronze"
WAREHOUSE = "warehouse"
QUARANTINE_TABLE = "load_rejects"

SILVER_TABLES = {f"silver.{f.name}": f.name for f in FEEDS}
GOLD_TABLES = ["gold.dim_customers", "gold.dim_products", "gold.fact_sales"]


class TooManyRejects(RuntimeError):
    """A feed had more over-wide rows than the load allows."""


def _counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def load_feed(spark: SparkSession, source_dir: str, feed: Feed, wh: Warehouse, snapshot: str
              ) -> tuple[str, dict[str, int], DataFrame]:
    """Write one Parquet feed, split into accepted and over-wide rows.

    Returns the path of the accepted rows, the row counts and every over-wide value.
    Each part is written by a scan of its own: one write split by folder would first sort
    all rows of a task by their folder, in memory that grows with the task's rows.
    """
    rows = read_feed(spark, source_dir, feed)
    paths = {"ok": wh.write(accepted(rows, feed), BRONZE, feed.name, snapshot),
             "overwide": wh.write(rejected(rows, feed), BRONZE, f"{feed.name}_overwide", snapshot)}
    stored = {route: spark.read.schema(feed.schema).parquet(path) for route, path in paths.items()}
    counts = {route: part.count() for route, part in stored.items()}
    return paths["ok"], counts, width_violations(stored["overwide"], feed)


def load_bronze_tables(spark: SparkSession, source_dir: str, max_rejects: int | None = None,
                       warehouse: Warehouse | None = None) -> tuple[list[tuple], str]:
    """Load the six feeds into a new Bronze snapshot and publish it.

    Accepted and over-wide rows are written apart without a shuffle or a sort
    (see :func:`load_feed`), and both counts are read from Parquet footers.
    Over-wide values go to the quarantine table with feed and column. If any
    feed has more rejected rows than ``max_rejects`` nothing is published and
    the previous Bronze tables stay current. Returns the per-feed counts and
    the snapshot id.
    """
    wh = warehouse or Warehouse(spark)
    snapshot = new_snapshot_id()
    tables, report, overwide = {}, [], []
    for feed in FEEDS:
        tables[feed.name], counts, violations = load_feed(spark, source_dir, feed, wh, snapshot)
        report.append((feed.name, counts["ok"], counts["overwide"]))
        overwide.append(violations)
    too_many = [r for r in report if max_rejects is not None and r[2] > max_rejects]
    if too_many:
        raise TooManyRejects(
            "rejected rows above the limit of %d: %s" % (
                max_rejects, ", ".join(f"{name}={n}" for name, _, n in too_many)))
    tables[QUARANTINE_TABLE] = wh.write(reduce(DataFrame.unionByName, overwide), BRONZE,
                                        QUARANTINE_TABLE, snapshot)
    counts = {name: n for name, n, _ in report}
    counts.update({f"{name}.rejected": r for name, _, r in report})
    wh.commit(BRONZE, snapshot, tables, counts)
    return report, snapshot


def load_bronze(spark: SparkSession, source_dir: str, max_rejects: int | None = None
                ) -> DataFrame:
    """Reload all six feeds into Bronze; (table_name, row_count, rejected) per feed."""
    report, _ = load_bronze_tables(spark, source_dir, max_rejects)
    return _counts_frame(spark, report, "table_name string, row_count bigint, rejected bigint")


def publish_warehouse(spark: SparkSession, bronze: dict[str, DataFrame],
                      as_of: date = DEFAULT_AS_OF, warehouse: Warehouse | None = None
                      ) -> tuple[list[tuple], str]:
    """Rebuild the six Silver tables and the three Gold tables, then publish all nine.

    Silver is written first and read back, so Gold is computed from the
    stored tables rather than from the cleansing lineage; tables that don't
    depend on each other are written side by side. Every table is
    conformed to its declared schema. Only after every write succeeded is one
    commit record appended; the nine tables are then registered as views
    (``silver_crm_cust_info`` ... ``gold_fact_sales``).
    """
    wh = warehouse or Warehouse(spark)
    snapshot = new_snapshot_id()
    silver = silver_frames(bronze, as_of)
    written = wh.write_all({feed: conform_schema(rows, SILVER_SCHEMAS[feed])
                            for feed, rows in silver.items()}, "silver", snapshot)
    stored = {feed: spark.read.parquet(path) for feed, path in written.items()}
    paths = {qualified: written[feed] for qualified, feed in SILVER_TABLES.items()}
    customers, n_customers = build_dim_customers(
        stored[CUSTOMERS.name], stored[DEMOGRAPHICS.name], stored[LOCATIONS.name])
    products, n_products = build_dim_products(stored[PRODUCTS.name], stored[CATEGORIES.name])
    dimensions = wh.write_all({
        "dim_customers": conform_schema(customers, GOLD_SCHEMAS["dim_customers"]),
        "dim_products": conform_schema(products, GOLD_SCHEMAS["dim_products"])}, "gold", snapshot)
    paths |= {f"gold.{name}": path for name, path in dimensions.items()}
    fact = build_fact_sales(stored[SALES.name],
                            spark.read.parquet(paths["gold.dim_products"]),
                            spark.read.parquet(paths["gold.dim_customers"]),
                            n_products, n_customers)
    paths["gold.fact_sales"] = wh.write(conform_schema(fact, GOLD_SCHEMAS["fact_sales"]),
                                        "gold", "fact_sales", snapshot)
    counts = {name: spark.read.parquet(path).count() for name, path in paths.items()}
    wh.commit(WAREHOUSE, snapshot, paths, counts)
    wh.publish_views(WAREHOUSE)
    return [(name, counts[name]) for name in paths], snapshot


def refresh_warehouse(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
                      ) -> DataFrame:
    """Rebuild Silver and Gold from the accepted feed rows; (table_name, row_count)."""
    bronze = {f.name: read_feed(spark, source_dir, f).filter(fits_widths(f)) for f in FEEDS}
    report, _ = publish_warehouse(spark, bronze, as_of)
    return _counts_frame(spark, report, "table_name string, row_count bigint")


def run_quality_checks(spark: SparkSession, warehouse: Warehouse, as_of: date = DEFAULT_AS_OF,
                       published: str | None = None) -> str:
    """Run the five checks on the published tables, keep their rows, publish a report.

    ``published`` names a snapshot of the warehouse; by default the newest.
    """
    published = warehouse.latest(WAREHOUSE, published)
    if published is None:
        raise RuntimeError("the warehouse has not been published yet")
    silver = {feed: spark.read.parquet(published.tables[q]) for q, feed in SILVER_TABLES.items()}
    star = StarSchema(spark.read.parquet(published.tables["gold.dim_customers"]),
                      spark.read.parquet(published.tables["gold.dim_products"]),
                      spark.read.parquet(published.tables["gold.fact_sales"]),
                      published.counts["gold.dim_customers"],
                      published.counts["gold.dim_products"])
    stored = keep_check_rows(run_checks(silver, star), warehouse)
    snapshot = new_snapshot_id()
    path = warehouse.write(summarize_checks(stored).coalesce(1), "checks", "quality_report",
                           snapshot)
    warehouse.commit("checks/report", snapshot, {"quality_report": path})
    return path


def _run_key(source_dir: str, as_of: date, max_rejects: int | None) -> str:
    text = f"{source_dir.rstrip('/')}|{as_of.isoformat()}|{max_rejects}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


STAGES = ["load_bronze", "refresh_warehouse", "quality_report"]


def build_warehouse(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF,
                    max_rejects: int | None = None, run_id: str | None = None,
                    stop_after: str | None = None) -> DataFrame:
    """Load Bronze, refresh Silver and Gold, run the checks; resumable by stage.

    Each finished stage is recorded under the run's id (by default derived
    from the source folder, run date and reject limit). If the last run with
    this id was interrupted, a rerun resumes at its first unfinished stage,
    reading the snapshots that its own earlier stages published, so it ends
    with the same tables and report as an uninterrupted run. After a finished
    run the next one loads everything anew. ``stop_after`` ends the run after
    the named stage.
    """
    wh = Warehouse(spark)
    run = run_id or _run_key(source_dir, as_of, max_rejects)
    scope = f"build/{run}"

    finished = wh.latest(f"{scope}/quality_report")

    def done(stage: str):
        """The stage's commit, unless it belongs to a run that has finished."""
        commit = wh.latest(f"{scope}/{stage}")
        old = commit and finished and commit.snapshot <= finished.snapshot
        return None if old else commit

    if done("load_bronze") is None:
        report, snapshot = load_bronze_tables(spark, source_dir, max_rejects, wh)
        bronze_commit = wh.latest(BRONZE, snapshot)
        counts = {f"{name}.loaded": n for name, n, _ in report}
        counts.update({f"{name}.rejected": r for name, _, r in report})
        wh.commit(f"{scope}/load_bronze", snapshot,
                  {k: v for k, v in bronze_commit.tables.items()}, counts)
    if stop_after == "load_bronze":
        return spark.createDataFrame([], "check_name string, result_rows bigint, passed boolean")
    if done("refresh_warehouse") is None:
        loaded = done("load_bronze")
        bronze = {f.name: spark.read.parquet(loaded.tables[f.name]).select(*f.columns)
                  for f in FEEDS}
        report, snapshot = publish_warehouse(spark, bronze, as_of, wh)
        wh.commit(f"{scope}/refresh_warehouse", snapshot,
                  wh.latest(WAREHOUSE, snapshot).tables,
                  dict(report))
    if stop_after == "refresh_warehouse":
        return spark.createDataFrame([], "check_name string, result_rows bigint, passed boolean")
    if done("quality_report") is None:
        path = run_quality_checks(spark, wh, as_of, done("refresh_warehouse").snapshot)
        wh.commit(f"{scope}/quality_report", path.rsplit("/", 1)[-1],
                  {"quality_report": path})
    return spark.read.parquet(done("quality_report").tables["quality_report"])


# Reference SQL (DuckDB dialect) for the job reports, over the raw feeds.


def _load_report_sql() -> str:
    parts = []
    for f in FEEDS:
        fits = " AND ".join(f"coalesce(length({c}) <= {w}, true)" for c, w in f.widths.items())
        parts.append(f"SELECT '{f.name}' AS table_name, "
                     f"count(*) FILTER (WHERE {fits})::BIGINT AS row_count, "
                     f"count(*) FILTER (WHERE NOT ({fits}))::BIGINT AS rejected FROM {f.name}")
    return "\nUNION ALL ".join(parts)


LOAD_BRONZE_SQL = _load_report_sql()

REFRESH_WAREHOUSE_SQL = "WITH " + GOLD_TABLES_SQL + """
SELECT 'silver.crm_cust_info' AS table_name, count(*)::BIGINT AS row_count
FROM silver_crm_cust_info
UNION ALL SELECT 'silver.crm_prd_info', count(*) FROM silver_crm_prd_info
UNION ALL SELECT 'silver.crm_sales_details', count(*) FROM silver_crm_sales_details
UNION ALL SELECT 'silver.erp_cust_az12', count(*) FROM silver_erp_cust_az12
UNION ALL SELECT 'silver.erp_loc_a101', count(*) FROM silver_erp_loc_a101
UNION ALL SELECT 'silver.erp_px_cat_g1v2', count(*) FROM silver_erp_px_cat_g1v2
UNION ALL SELECT 'gold.dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'gold.dim_products', count(*) FROM dim_products
UNION ALL SELECT 'gold.fact_sales', count(*) FROM fact_sales
"""

BUILD_WAREHOUSE_SQL = QUALITY_REPORT_SQL


def load_bronze_files(spark: SparkSession, source_dir: str, max_rejects: int | None = None,
                      layout: dict[str, str] | None = None,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Load the six delimited extracts into a new Bronze snapshot and publish it.

    Every line is accepted, malformed or over-wide. Accepted rows make up the
    Bronze table, with exactly the declared columns; the others go to the two
    quarantine tables. The extracts are parsed once for each of the two. A
    missing feed or more rejected rows than ``max_rejects`` in any feed stops
    the load before anything is published.
    Returns (table_name, row_count, rejected) per feed.
    """
    wh = warehouse or Warehouse(spark)
    places = layout or CSV_LAYOUT
    snapshot = new_snapshot_id()
    tables, report, malformed, overwide = {}, [], [], []
    for feed in FEEDS:
        rows = route_rows(
            read_feed_csv(spark, f"{source_dir.rstrip('/')}/{places[feed.name]}", feed), feed)
        tables[feed.name] = wh.write(rows.filter(F.col("route") == "ok").select(*feed.columns),
                                     BRONZE, feed.name, snapshot)
        rejects = spark.read.parquet(wh.write(rows.filter(F.col("route") != "ok"), BRONZE,
                                              f"{feed.name}_rejected", snapshot))
        report.append((feed.name, spark.read.parquet(tables[feed.name]).count(),
                       rejects.count()))
        malformed.append(rejects.filter(F.col("route") == "malformed").select(
            F.lit(feed.name).alias("feed"), F.col("_corrupt_record").alias("line")))
        overwide.append(width_violations(rejects.filter(F.col("route") == "overwide"), feed))
    too_many = [r for r in report if max_rejects is not None and r[2] > max_rejects]
    if too_many:
        raise TooManyRejects(
            "rejected rows above the limit of %d: %s" % (
                max_rejects, ", ".join(f"{name}={n}" for name, _, n in too_many)))
    tables[QUARANTINE_TABLE] = wh.write(reduce(DataFrame.unionByName, overwide), BRONZE,
                                        QUARANTINE_TABLE, snapshot)
    tables["malformed_lines"] = wh.write(reduce(DataFrame.unionByName, malformed), BRONZE,
                                         "malformed_lines", snapshot)
    wh.commit(BRONZE, snapshot, tables, {name: n for name, n, _ in report})
    return _counts_frame(spark, report, "table_name string, row_count bigint, rejected bigint")


def extracts_to_star(spark: SparkSession, source_dir: str, as_of: date | None = None,
                     max_rejects: int | None = None) -> DataFrame:
    """Carry the six delimited extracts through Bronze and Silver to the Gold star.

    Bronze is loaded and published first, Silver and Gold are then built from
    the stored Bronze tables and published together, so later sessions find
    them through the warehouse (see :func:`star_from_warehouse`). ``as_of`` is
    today unless given. Returns the stored star (see :func:`sales_with_names`).
    """
    wh = Warehouse(spark)
    load_bronze_files(spark, source_dir, max_rejects, warehouse=wh)
    loaded = wh.latest(BRONZE)
    bronze = {f.name: spark.read.parquet(loaded.tables[f.name]) for f in FEEDS}
    publish_warehouse(spark, bronze, as_of or date.today(), wh)
    return sales_with_names(star_from_warehouse(spark, wh))
