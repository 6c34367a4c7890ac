"""The five warehouse integrity checks and their summary report.

A check returns its offending rows; an empty result passes. The gender
profile lists all CRM/ERP gender pairs and has no expectation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.functions.text import natural_key
from tallyhouse.operators.aggregates import distinct_values
from tallyhouse.operators.joins import find_orphans
from tallyhouse.plans.gold import (
    GOLD_TABLES_SQL, StarSchema, build_star, current_product_rows)
from tallyhouse.plans.silver import silver_from_feeds
from tallyhouse.schemas import (
    CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS)

CHECK_NAMES = ["check_customer_unique", "profile_gender_sources", "check_product_unique",
               "check_customer_fk", "check_product_fk"]


def customers_multiplied(ci: DataFrame, ca: DataFrame, la: DataFrame) -> DataFrame:
    """Customer ids the ERP joins turn into several rows: (cst_id, n).

    Rows are counted for each key and the counts multiplied, so a key that many
    rows share isn't expanded.
    """
    rows = (ci.groupBy("cst_id", natural_key("cst_key").alias("_key"))
            .agg(F.count(F.lit(1)).alias("n")))
    for erp in (ca, la):
        matches = erp.groupBy(natural_key("cid").alias("_cid")).agg(
            F.count(F.lit(1)).alias("_matches"))
        rows = rows.join(matches, rows["_key"] == matches["_cid"], "left").select(
            "cst_id", "_key", (F.col("n") * F.coalesce("_matches", F.lit(1))).alias("n"))
    return rows.groupBy("cst_id").agg(F.sum("n").alias("n")).filter(F.col("n") > 1)


def gender_pairs(ci: DataFrame, ca: DataFrame) -> DataFrame:
    """Every (CRM gender, ERP gender) pair; ERP gender NULL without a match.

    The location feed cannot change the distinct pairs, so it is not joined. Each
    side is reduced to its distinct genders for a key before the join.
    """
    demo = ca.select(natural_key("cid").alias("_ca_key"), "gen").distinct()
    base = ci.select("cst_gndr", natural_key("cst_key").alias("_key")).distinct()
    return distinct_values(base.join(demo, base["_key"] == demo["_ca_key"], "left"),
                           ["cst_gndr", "gen"])


def products_multiplied(pi: DataFrame, pc: DataFrame) -> DataFrame:
    """Product numbers with several current rows after the category join.

    Grouped ignoring case and trailing spaces; the smallest spelling names the
    group.
    """
    rows = current_product_rows(pi, pc)
    return (rows.groupBy(natural_key("prd_key").alias("_pk"))
            .agg(F.min("prd_key").alias("prd_key"), F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1).select("prd_key", "n"))


def unknown_customers(fact: DataFrame) -> DataFrame:
    """Fact lines that reference no customer."""
    return find_orphans(fact, "customer_key")


def unknown_products(fact: DataFrame) -> DataFrame:
    """Fact lines that reference no current product."""
    return find_orphans(fact, "product_key")


def run_checks(silver: dict[str, DataFrame], star: StarSchema) -> dict[str, DataFrame]:
    """All five checks over one build, by check name.

    Both foreign-key checks read the fact once: lines missing either key are
    materialized (a small share of the fact) and each check filters them.
    """
    ci, ca, la = silver[CUSTOMERS.name], silver[DEMOGRAPHICS.name], silver[LOCATIONS.name]
    orphans = star.fact_sales.filter(
        F.col("customer_key").isNull() | F.col("product_key").isNull()).checkpoint()
    return {
        "check_customer_unique": customers_multiplied(ci, ca, la),
        "profile_gender_sources": gender_pairs(ci, ca),
        "check_product_unique": products_multiplied(silver[PRODUCTS.name],
                                                    silver[CATEGORIES.name]),
        "check_customer_fk": unknown_customers(orphans),
        "check_product_fk": unknown_products(orphans),
    }


def summarize_checks(results: dict[str, DataFrame]) -> DataFrame:
    """One row per check: check_name, result_rows, passed (NULL for the profile)."""
    from functools import reduce
    parts = []
    for name in CHECK_NAMES:
        n = F.count(F.lit(1)).cast("bigint")
        passed = F.lit(None).cast("boolean") if name == "profile_gender_sources" else n == 0
        parts.append(results[name].agg(n.alias("result_rows"), passed.alias("passed"))
                     .select(F.lit(name).alias("check_name"), "result_rows", "passed"))
    return reduce(DataFrame.unionByName, parts)


def check_customer_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids multiplied by the ERP joins."""
    s = silver_from_feeds(spark, source_dir)
    return customers_multiplied(s[CUSTOMERS.name], s[DEMOGRAPHICS.name], s[LOCATIONS.name])


def profile_gender_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """All CRM/ERP gender combinations."""
    s = silver_from_feeds(spark, source_dir)
    return gender_pairs(s[CUSTOMERS.name], s[DEMOGRAPHICS.name])


def check_product_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers with several current rows."""
    s = silver_from_feeds(spark, source_dir)
    return products_multiplied(s[PRODUCTS.name], s[CATEGORIES.name])


def check_customer_fk(spark: SparkSession, source_dir: str,
                      as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Fact lines without a customer."""
    return unknown_customers(build_star(silver_from_feeds(spark, source_dir, as_of)).fact_sales)


def check_product_fk(spark: SparkSession, source_dir: str,
                     as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Fact lines without a current product."""
    return unknown_products(build_star(silver_from_feeds(spark, source_dir, as_of)).fact_sales)


def keep_check_rows(results: dict[str, DataFrame], warehouse) -> dict[str, DataFrame]:
    """Store each check's offending rows as a published snapshot; return them as stored.

    Counting the stored rows reads Parquet footers, so the report does not
    evaluate any check twice.
    """
    from tallyhouse.sources.storage import new_snapshot_id
    snapshot = new_snapshot_id()
    paths = {name: warehouse.write(rows, "checks", name, snapshot)
             for name, rows in results.items()}
    warehouse.commit("checks", snapshot, paths)
    spark = next(iter(results.values())).sparkSession
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def quality_report(spark: SparkSession, source_dir: str,
                   as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Row count and verdict of each of the five checks; their rows are kept.

    The offending rows of every check are written under the warehouse's
    ``checks`` scope for inspection before the report is built from them.
    """
    from tallyhouse.sources.storage import Warehouse
    silver = silver_from_feeds(spark, source_dir, as_of)
    kept = keep_check_rows(run_checks(silver, build_star(silver)), Warehouse(spark))
    return summarize_checks(kept)


# Reference SQL (DuckDB dialect) over the raw feeds registered as views.
CHECK_CUSTOMER_UNIQUE_SQL = "WITH " + GOLD_TABLES_SQL + """
SELECT ci.cst_id, count(*)::BIGINT AS n
FROM silver_crm_cust_info ci
LEFT JOIN silver_erp_cust_az12 ca ON upper(rtrim(ca.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))
LEFT JOIN silver_erp_loc_a101 la ON upper(rtrim(la.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))
GROUP BY ci.cst_id HAVING count(*) > 1
"""

PROFILE_GENDER_SOURCES_SQL = "WITH " + GOLD_TABLES_SQL + """
SELECT DISTINCT ci.cst_gndr, ca.gen
FROM silver_crm_cust_info ci
LEFT JOIN silver_erp_cust_az12 ca ON upper(rtrim(ca.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))
"""

CHECK_PRODUCT_UNIQUE_SQL = "WITH " + GOLD_TABLES_SQL + """
SELECT min(pi.prd_key) AS prd_key, count(*)::BIGINT AS n
FROM silver_crm_prd_info pi
LEFT JOIN silver_erp_px_cat_g1v2 pc ON upper(rtrim(pc.id, ' ')) = upper(rtrim(pi.cat_id, ' '))
WHERE pi.prd_end_dt IS NULL
GROUP BY upper(rtrim(pi.prd_key, ' ')) HAVING count(*) > 1
"""

CHECK_CUSTOMER_FK_SQL = ("WITH " + GOLD_TABLES_SQL
                         + " SELECT * FROM fact_sales WHERE customer_key IS NULL")
CHECK_PRODUCT_FK_SQL = ("WITH " + GOLD_TABLES_SQL
                        + " SELECT * FROM fact_sales WHERE product_key IS NULL")

QUALITY_REPORT_SQL = "WITH " + GOLD_TABLES_SQL + """,
q1 AS (SELECT ci.cst_id FROM silver_crm_cust_info ci
       LEFT JOIN silver_erp_cust_az12 ca ON upper(rtrim(ca.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))
       LEFT JOIN silver_erp_loc_a101 la ON upper(rtrim(la.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))
       GROUP BY ci.cst_id HAVING count(*) > 1),
q2 AS (SELECT DISTINCT ci.cst_gndr, ca.gen FROM silver_crm_cust_info ci
       LEFT JOIN silver_erp_cust_az12 ca ON upper(rtrim(ca.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))),
q3 AS (SELECT upper(rtrim(pi.prd_key, ' ')) AS k FROM silver_crm_prd_info pi
       LEFT JOIN silver_erp_px_cat_g1v2 pc ON upper(rtrim(pc.id, ' ')) = upper(rtrim(pi.cat_id, ' '))
       WHERE pi.prd_end_dt IS NULL GROUP BY 1 HAVING count(*) > 1)
SELECT 'check_customer_unique' AS check_name, count(*)::BIGINT AS result_rows,
       count(*) = 0 AS passed FROM q1
UNION ALL SELECT 'profile_gender_sources', count(*), CAST(NULL AS BOOLEAN) FROM q2
UNION ALL SELECT 'check_product_unique', count(*), count(*) = 0 FROM q3
UNION ALL SELECT 'check_customer_fk', count(*), count(*) = 0 FROM fact_sales
  WHERE customer_key IS NULL
UNION ALL SELECT 'check_product_fk', count(*), count(*) = 0 FROM fact_sales
  WHERE product_key IS NULL
"""
