"""Customer state over repeated deliveries: history, upserts, stable keys, identities.

The batch warehouse keeps only each customer's newest version and numbers
customers by position. These jobs keep the full version history, converge a
customer table under out-of-order deliveries, hand out keys that never
change, and link customer ids and key spellings across CRM and ERP.
"""

from __future__ import annotations

import hashlib

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import strip_prefix
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.history import latest_per_key
from tallyhouse.operators.keys import surrogate_key
from tallyhouse.plans.bronze import ACCEPTED_FEEDS_SQL, bronze_table
from tallyhouse.plans.silver import (
    SILVER_TABLES_SQL, clean_customers, decode_customer_columns)
from tallyhouse.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from tallyhouse.sources.storage import Commit, Warehouse, new_snapshot_id

OTHER_COLUMNS = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def version_history(bronze: DataFrame) -> DataFrame:
    """SCD type 2 history: one row per distinct version of each customer id.

    Versions are ordered by create date (NULL first), then the other
    delivered columns descending, so the last version is the row the Silver
    table keeps.
    """
    order = [F.col("cst_create_date").asc_nulls_first()] + [
        F.col(c).desc_nulls_last() for c in OTHER_COLUMNS]
    w = Window.partitionBy("cst_id").orderBy(*order)
    versions = (bronze.filter(F.col("cst_id").isNotNull()).distinct()
                .withColumn("version", F.row_number().over(w))
                .withColumn("valid_to", F.lead("cst_create_date").over(w))
                .withColumn("_next", F.lead(F.lit(1)).over(w)))
    return versions.select("cst_id", F.col("version").cast("int").alias("version"),
                           "cst_key", *decode_customer_columns(),
                           F.col("cst_create_date").alias("valid_from"), "valid_to",
                           F.col("_next").isNull().alias("is_current"))


def newest_versions(rows: DataFrame) -> DataFrame:
    """The delivered row that wins per id (newest date, then smallest other columns).

    This choice is associative and commutative, so merging deliveries in any
    grouping or order, or merging one twice, gives the same rows.
    """
    order = [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in OTHER_COLUMNS]
    return latest_per_key(rows, ["cst_id"], order)


def merge_customer_batch(spark: SparkSession, batch: DataFrame, wh: Warehouse,
                         scope: str = "customer_state") -> DataFrame:
    """Upsert one delivery into the customer state table and publish the result.

    The state keeps the winning *delivered* row per id, so later tie-breaks
    use the same columns as the Silver rule. The new state is written as a
    fresh snapshot and published with one commit; the table being read is
    never overwritten. Deliveries merged at the same time all end up in the state.
    """
    def merged(current: Commit | None, snapshot: str) -> dict[str, str]:
        rows = batch.select(*CUSTOMERS.columns)
        if current is not None:
            rows = spark.read.parquet(current.tables["state"]).unionByName(rows)
        return {"state": wh.write(newest_versions(rows), "state", scope, snapshot)}

    return spark.read.parquet(wh.update(scope, merged).tables["state"])


def delivery_batches(bronze: DataFrame) -> list[DataFrame]:
    """The feed split into deliveries by create year, newest year first.

    Rows without a create date come last. Used to replay a feed as
    out-of-order deliveries.
    """
    years = [r[0] for r in bronze.select(F.year("cst_create_date").alias("y")).distinct()
             .orderBy(F.col("y").desc_nulls_last()).collect()]
    return [bronze.filter(F.year("cst_create_date").eqNullSafe(F.lit(y))) for y in years]


def customer_state_view(state: DataFrame) -> DataFrame:
    """The cleaned customer table of a state (same shape as the Silver table)."""
    return clean_customers(state)


def assign_stable_keys(spark: SparkSession, customers: DataFrame, wh: Warehouse,
                       scope: str = "customer_keys") -> DataFrame:
    """Give every new customer id the next keys; existing ids keep theirs.

    New ids are numbered after the largest key already given, in id order,
    with the same range-partitioned numbering as the dimensions. The
    registry is published as a new snapshot. Of two loads at the same time, the
    second to finish numbers its customers again, after those of the first.
    """
    ids = customers.select(F.col("cst_id").alias("customer_id")).filter(
        F.col("customer_id").isNotNull()).distinct()

    def extended(current: Commit | None, snapshot: str) -> dict[str, str]:
        new_ids, start, registry = ids, 0, None
        if current is not None:
            registry = spark.read.parquet(current.tables["registry"])
            new_ids = ids.join(registry.select("customer_id"), "customer_id", "left_anti")
            start = registry.agg(F.max("customer_key")).first()[0] or 0
        keyed, _ = surrogate_key(new_ids, "_pos", [F.col("customer_id").asc()])
        fresh = keyed.select("customer_id", (F.col("_pos") + start).alias("customer_key"))
        result = fresh if registry is None else registry.unionByName(fresh)
        return {"registry": wh.write(result, "state", scope, snapshot)}

    return spark.read.parquet(wh.update(scope, extended).tables["registry"])


def normalize_identity(c: Column) -> Column:
    """Key spelling used for identity matching: upper case, no '-' or spaces, no NAS prefix."""
    flat = F.replace(F.replace(F.upper(c), F.lit("-"), F.lit("")), F.lit(" "), F.lit(""))
    return strip_prefix(flat, "NAS")


def identity_clusters(crm: DataFrame, demographics: DataFrame, locations: DataFrame
                      ) -> DataFrame:
    """Connected components of customer ids and normalized key spellings."""
    crm_key = normalize_identity(F.col("cst_key"))
    key_values = reduce(DataFrame.union, [
        crm.select(crm_key.alias("v")),
        demographics.select(normalize_identity(F.col("cid")).alias("v")),
        locations.select(normalize_identity(F.col("cid")).alias("v"))])
    key_nodes = (key_values.filter(F.col("v").isNotNull() & (F.col("v") != ""))
                 .distinct().select(F.lit("key").alias("node_type"),
                                    F.col("v").alias("node_value")))
    id_nodes = (crm.filter(F.col("cst_id").isNotNull())
                .select(F.lit("cst_id").alias("node_type"),
                        F.col("cst_id").cast("string").alias("node_value")).distinct())
    nodes = id_nodes.unionByName(key_nodes).withColumn(
        "id", F.concat_ws(":", "node_type", "node_value"))
    edges = (crm.filter(F.col("cst_id").isNotNull() & crm_key.isNotNull() & (crm_key != ""))
             .select(F.concat(F.lit("cst_id:"), F.col("cst_id").cast("string")).alias("src"),
                     F.concat(F.lit("key:"), crm_key).alias("dst")))
    labels = connected_components(nodes.select("id"), edges)
    labeled = nodes.join(labels, "id")
    stats = labeled.groupBy("component").agg(
        F.min(F.when(F.col("node_type") == "key", F.col("node_value"))).alias("cluster_key"),
        F.count(F.lit(1)).alias("cluster_size"))
    return labeled.join(stats, "component").select("node_type", "node_value", "cluster_key",
                                                   "cluster_size")


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer version history with validity intervals."""
    return version_history(bronze_table(spark, source_dir, CUSTOMERS))


def upsert_customer_state(spark: SparkSession, source_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Replay the customer feed as out-of-order upserts; return the converged table."""
    wh = warehouse or Warehouse(spark)
    scope = f"customer_state/{new_snapshot_id()}"
    state = None
    for batch in delivery_batches(bronze_table(spark, source_dir, CUSTOMERS)):
        state = merge_customer_batch(spark, batch, wh, scope)
    if state is None:
        state = bronze_table(spark, source_dir, CUSTOMERS).limit(0)
    return customer_state_view(state)


def stable_customer_keys(spark: SparkSession, source_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Keys handed out delivery by delivery (oldest year first); never renumbered.

    The warehouse keeps one registry for each source folder: a later call
    numbers only the customers that are new since then.
    """
    wh = warehouse or Warehouse(spark)
    source = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    scope = f"customer_keys/{source}"
    bronze = bronze_table(spark, source_dir, CUSTOMERS)
    registry = None
    for batch in reversed(delivery_batches(bronze)):
        registry = assign_stable_keys(spark, clean_customers(batch), wh, scope)
    if registry is None:
        return spark.createDataFrame([], "customer_id bigint, customer_key bigint")
    return registry


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identity clusters over CRM ids and CRM/ERP key spellings."""
    return identity_clusters(bronze_table(spark, source_dir, CUSTOMERS),
                             bronze_table(spark, source_dir, DEMOGRAPHICS),
                             bronze_table(spark, source_dir, LOCATIONS))


# Reference SQL (DuckDB dialect) over the raw feeds registered as views.

#: CTEs (to follow other CTEs) numbering the distinct versions of each customer id.
CUSTOMER_VERSIONS_CTES = """,
v AS (SELECT DISTINCT * FROM bronze_crm_cust_info WHERE cst_id IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS version, lead(cst_create_date) OVER w AS valid_to,
             lead(1) OVER w IS NULL AS is_current
      FROM v
      WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS FIRST,
                   cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
                   cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
                   cst_gndr DESC NULLS LAST))"""

CUSTOMER_HISTORY_SELECT = """
SELECT cst_id, version::INTEGER AS version, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single'
            WHEN 'M' THEN 'Married' ELSE 'N/A' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'N/A' END AS cst_gndr,
       cst_create_date AS valid_from, valid_to, is_current
FROM o
"""

CUSTOMER_HISTORY_SCD2_SQL = ("WITH " + ACCEPTED_FEEDS_SQL + CUSTOMER_VERSIONS_CTES
                             + CUSTOMER_HISTORY_SELECT)

UPSERT_CUSTOMER_STATE_SQL = "WITH " + SILVER_TABLES_SQL + " SELECT * FROM silver_crm_cust_info"

FACT_SALES_CUSTOMER_POINT_IN_TIME_SQL = (
    "WITH " + SILVER_TABLES_SQL + CUSTOMER_VERSIONS_CTES + ",\nh AS ("
    + CUSTOMER_HISTORY_SELECT + ")" + """
SELECT s.sls_ord_num AS order_number, s.sls_cust_id AS customer_id,
       s.sls_order_dt AS order_date, h.version, h.cst_key AS customer_number,
       h.cst_marital_status AS marital_status, h.cst_gndr AS gender,
       s.sls_sales AS sales_amount
FROM silver_crm_sales_details s
LEFT JOIN h ON h.cst_id = s.sls_cust_id AND h.valid_from <= s.sls_order_dt
           AND (h.valid_to IS NULL OR s.sls_order_dt < h.valid_to)
""")
