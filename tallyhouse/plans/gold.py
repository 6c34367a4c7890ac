"""Gold: the sales star schema.

Two dimensions with positional surrogate keys and one fact. The dimensions are
keyed once per build (a range shuffle and a reliable checkpoint, see
:mod:`tallyhouse.operators.keys`) and the fact looks the keys up with a
broadcast join when a dimension is small enough, or a salted shuffle join
when it is not.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.functions.text import natural_key, prefer_source
from tallyhouse.operators.joins import (
    checked_broadcast, enrich_left, enrich_left_skewed, lookup_keys)
from tallyhouse.operators.keys import surrogate_key
from tallyhouse.operators.projections import current_rows, project_rename
from tallyhouse.plans.silver import SILVER_TABLES_SQL, silver_from_feeds
from tallyhouse.schemas import (
    CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES)

CUSTOMER_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "country",
                    "marital_status", "gender", "birthdate", "create_date"]
PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category_id",
                   "category", "subcategory", "maintenance", "cost", "product_line",
                   "start_date"]


#: Silver column -> Gold column of the product dimension, in output order.
PRODUCT_NAMES = {
    "prd_id": "product_id", "prd_key": "product_number", "prd_nm": "product_name",
    "cat_id": "category_id", "cat": "category", "subcat": "subcategory",
    "maintenance": "maintenance", "prd_cost": "cost", "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
#: Silver column -> Gold column of the sales fact, in output order.
FACT_NAMES = {
    "sls_ord_num": "order_number", "product_key": "product_key",
    "customer_key": "customer_key", "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date", "sls_due_dt": "due_date", "sls_sales": "sales_amount",
    "sls_quantity": "quantity", "sls_price": "price",
}


@dataclass
class StarSchema:
    """The three Gold tables of one build, with the dimensions' row counts.

    ``fact_with(product_columns, customer_columns)`` gives the fact with more columns of
    its dimension rows, taken in the same lookups as the keys. Stored facts have none.
    """

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    customer_rows: int
    product_rows: int
    fact_with: Callable[[Sequence[str], Sequence[str]], DataFrame] | None = None


def customer_rows(ci: DataFrame, ca: DataFrame, la: DataFrame) -> DataFrame:
    """CRM customers left-joined to every matching ERP demographics and location row.

    Keys match ignoring case and trailing spaces; several matches multiply a
    customer, a miss gives NULLs. An ERP key shared by a large share of the
    rows (a junk or blank key) is spread over salted buckets.
    """
    demo = ca.select(natural_key("cid").alias("_ca_key"), "bdate", "gen")
    loc = la.select(natural_key("cid").alias("_la_key"), "cntry")
    base = ci.withColumn("_key", natural_key("cst_key"))
    with_demo = enrich_left_skewed(base, demo, F.col("_key"), F.col("_ca_key"))
    return (enrich_left_skewed(with_demo, loc, F.col("_key"), F.col("_la_key"))
            .drop("_key", "_ca_key", "_la_key"))


def build_dim_customers(ci: DataFrame, ca: DataFrame, la: DataFrame
                        ) -> tuple[DataFrame, int]:
    """Customer dimension and its row count.

    ``customer_key`` numbers rows by customer id (NULL first), ties broken by
    the other output columns; gender falls back from CRM to ERP.
    """
    rows = customer_rows(ci, ca, la).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS]
    return surrogate_key(rows, "customer_key", order)


def current_product_rows(pi: DataFrame, pc: DataFrame) -> DataFrame:
    """Open-ended product versions left-joined to every matching category row.

    The category feed is small and does not grow with sales; it is broadcast
    only after its size is checked.
    """
    cats = checked_broadcast(pc.select(natural_key("id").alias("_cat_key"),
                                       "cat", "subcat", "maintenance"))
    current = current_rows(pi, "prd_end_dt")
    return (enrich_left(current, cats, natural_key(current["cat_id"]) == cats["_cat_key"])
            .drop("_cat_key"))


def build_dim_products(pi: DataFrame, pc: DataFrame) -> tuple[DataFrame, int]:
    """Product dimension and its row count, keyed by start date then product number."""
    rows = project_rename(current_product_rows(pi, pc), PRODUCT_NAMES)
    order = [F.col("start_date").asc_nulls_first(), F.col("product_number").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in PRODUCT_COLUMNS
              if c not in ("start_date", "product_number")]
    return surrogate_key(rows, "product_key", order)


def build_fact_sales(sd: DataFrame, products: DataFrame, customers: DataFrame,
                     product_rows: int | None = None,
                     customer_rows_: int | None = None,
                     product_columns: Sequence[str] = (),
                     customer_columns: Sequence[str] = ()) -> DataFrame:
    """Sales lines with the surrogate keys of their current product and customer.

    Misses (including NULL ids) keep the line with a NULL key; the current
    product is used whatever the order date. ``product_columns`` and
    ``customer_columns`` of the same dimension rows follow the fact's own columns.
    """
    with_product = lookup_keys(sd, products, natural_key("sls_prd_key"),
                               natural_key("product_number"),
                               ["product_key", *product_columns],
                               dim_rows=product_rows)
    with_both = lookup_keys(with_product, customers, F.col("sls_cust_id"),
                            F.col("customer_id"), ["customer_key", *customer_columns],
                            dim_rows=customer_rows_)
    return project_rename(
        with_both, FACT_NAMES | {c: c for c in (*product_columns, *customer_columns)})


def build_star(silver: dict[str, DataFrame]) -> StarSchema:
    """Key both dimensions once and define the fact over them."""
    customers, n_customers = build_dim_customers(
        silver[CUSTOMERS.name], silver[DEMOGRAPHICS.name], silver[LOCATIONS.name])
    products, n_products = build_dim_products(silver[PRODUCTS.name], silver[CATEGORIES.name])

    def fact_with(product_columns: Sequence[str], customer_columns: Sequence[str]) -> DataFrame:
        return build_fact_sales(silver[SALES.name], products, customers, n_products, n_customers,
                                product_columns, customer_columns)

    return StarSchema(customers, products, fact_with((), ()), n_customers, n_products, fact_with)


def star_from_feeds(spark: SparkSession, source_dir: str,
                    as_of: date = DEFAULT_AS_OF) -> StarSchema:
    return build_star(silver_from_feeds(spark, source_dir, as_of))


def star_from_warehouse(spark: SparkSession, warehouse=None) -> StarSchema:
    """The star schema of the newest warehouse publication.

    Marts built on it read the stored Gold tables instead of rebuilding and
    re-keying the dimensions; the dimension row counts come from the commit.
    """
    from tallyhouse.sources.storage import Warehouse
    wh = warehouse or Warehouse(spark)
    commit = wh.latest("warehouse")
    if commit is None:
        raise RuntimeError("the warehouse has not been published yet")

    def table(name: str) -> DataFrame:
        return spark.read.parquet(commit.tables[name])

    return StarSchema(table("gold.dim_customers"), table("gold.dim_products"),
                      table("gold.fact_sales"), commit.counts["gold.dim_customers"],
                      commit.counts["gold.dim_products"])


def sales_with_names(star: StarSchema) -> DataFrame:
    """Every fact row with its product's number and category and its customer's id,
    last name and country (NULL where the fact has no key)."""
    # Customers first: if they are many, rows are shuffled for them, still without texts
    # of the products.
    customers = lookup_keys(star.fact_sales, star.dim_customers, F.col("customer_key"),
                            F.col("customer_key"), ["customer_id", "last_name", "country"],
                            dim_rows=star.customer_rows)
    both = lookup_keys(customers, star.dim_products, F.col("product_key"),
                       F.col("product_key"), ["product_number", "category"],
                       dim_rows=star.product_rows)
    return both.select("order_number", "order_date", "product_number", "category",
                       "customer_id", "last_name", "country", "sales_amount", "quantity",
                       "price")


def dim_customers(spark: SparkSession, source_dir: str,
                  as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension built from the raw feeds."""
    silver = silver_from_feeds(spark, source_dir, as_of)
    return build_dim_customers(silver[CUSTOMERS.name], silver[DEMOGRAPHICS.name],
                               silver[LOCATIONS.name])[0]


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension built from the raw feeds."""
    silver = silver_from_feeds(spark, source_dir)
    return build_dim_products(silver[PRODUCTS.name], silver[CATEGORIES.name])[0]


def fact_sales(spark: SparkSession, source_dir: str,
               as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sales fact built from the raw feeds."""
    return star_from_feeds(spark, source_dir, as_of).fact_sales


# Reference SQL (DuckDB dialect) over the raw feeds registered as views.
#: CTE list (without WITH): Silver plus dim_customers, dim_products, fact_sales.
GOLD_TABLES_SQL = SILVER_TABLES_SQL + """,
customer_rows AS (
  SELECT ci.cst_id AS customer_id, ci.cst_key AS customer_number,
         ci.cst_firstname AS first_name, ci.cst_lastname AS last_name,
         la.cntry AS country, ci.cst_marital_status AS marital_status,
         CASE WHEN ci.cst_gndr <> 'N/A' THEN ci.cst_gndr ELSE coalesce(ca.gen, 'N/A') END AS gender,
         ca.bdate AS birthdate, ci.cst_create_date AS create_date
  FROM silver_crm_cust_info ci
  LEFT JOIN silver_erp_cust_az12 ca ON upper(rtrim(ca.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))
  LEFT JOIN silver_erp_loc_a101 la ON upper(rtrim(la.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
           first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST,
           marital_status NULLS FIRST, gender NULLS FIRST, birthdate NULLS FIRST,
           create_date NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM customer_rows),
product_rows AS (
  SELECT pi.prd_id AS product_id, pi.prd_key AS product_number, pi.prd_nm AS product_name,
         pi.cat_id AS category_id, pc.cat AS category, pc.subcat AS subcategory,
         pc.maintenance, pi.prd_cost AS cost, pi.prd_line AS product_line,
         pi.prd_start_dt AS start_date
  FROM silver_crm_prd_info pi
  LEFT JOIN silver_erp_px_cat_g1v2 pc ON upper(rtrim(pc.id, ' ')) = upper(rtrim(pi.cat_id, ' '))
  WHERE pi.prd_end_dt IS NULL),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
           product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST,
           category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST,
           cost NULLS FIRST, product_line NULLS FIRST) AS BIGINT) AS product_key, *
  FROM product_rows),
fact_sales AS (
  SELECT sd.sls_ord_num AS order_number, pr.product_key, cs.customer_key,
         sd.sls_order_dt AS order_date, sd.sls_ship_dt AS shipping_date,
         sd.sls_due_dt AS due_date, sd.sls_sales AS sales_amount,
         sd.sls_quantity AS quantity, sd.sls_price AS price
  FROM silver_crm_sales_details sd
  LEFT JOIN dim_products pr
    ON upper(rtrim(pr.product_number, ' ')) = upper(rtrim(sd.sls_prd_key, ' '))
  LEFT JOIN dim_customers cs ON cs.customer_id = sd.sls_cust_id)
"""

DIM_CUSTOMERS_SQL = "WITH " + GOLD_TABLES_SQL + " SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = "WITH " + GOLD_TABLES_SQL + " SELECT * FROM dim_products"
FACT_SALES_SQL = "WITH " + GOLD_TABLES_SQL + " SELECT * FROM fact_sales"
