"""Silver: cleansing of the six Bronze tables.

Each transform reads one Bronze table only, so the six are independent. Only
customers (newest version per id) and products (version intervals) shuffle;
the other four are single narrow projections.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.functions.dates import null_after, parse_int_date, stamp_load_date
from tallyhouse.functions.money import repair_amount, repair_price
from tallyhouse.functions.text import (
    GENDER_CODES, MARITAL_STATUS_CODES, PRODUCT_LINE_CODES, decode_code, fill_null, natural_key,
    remove_separator, split_category_id, split_product_number, standardize_country,
    strip_prefix, trim_spaces)
from tallyhouse.operators.history import close_intervals, latest_per_key
from tallyhouse.plans.bronze import ACCEPTED_FEEDS_SQL, bronze_frames, bronze_table
from tallyhouse.schemas import (
    CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES)


def _asc(cols):
    return [F.col(c).asc_nulls_first() for c in cols]


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Newest version per ``cst_id`` with trimmed names and decoded codes.

    NULL ids form one group. The latest create date wins and a NULL date loses
    to any date; remaining ties go to the smallest row in the other columns.
    """
    order = [F.col("cst_create_date").desc_nulls_last()] + _asc(
        ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"])
    latest = latest_per_key(bronze, ["cst_id"], order)
    return latest.select(
        "cst_id", "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_code("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        decode_code("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date")


def decode_customer_columns() -> list:
    """The cleaned name and code columns of a raw customer row (no deduplication)."""
    return [trim_spaces("cst_firstname").alias("cst_firstname"),
            trim_spaces("cst_lastname").alias("cst_lastname"),
            decode_code("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
            decode_code("cst_gndr", GENDER_CODES).alias("cst_gndr")]


def clean_products(bronze: DataFrame) -> DataFrame:
    """Split the key, default the cost, decode the line and rebuild end dates.

    End dates are the next version's start among rows with the same *full*
    delivered key (compared ignoring case and trailing spaces), so a product
    number filed under two category prefixes keeps two open versions. The
    delivered end date is discarded.
    """
    ties = _asc(["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"])
    closed = close_intervals(bronze, [natural_key("prd_key")], "prd_start_dt", ties,
                             "_next_start")
    extra = [c for c in bronze.columns if c.startswith("_")]
    return closed.select(
        *extra,
        "prd_id",
        split_category_id("prd_key").alias("cat_id"),
        split_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        fill_null("prd_cost", 0).alias("prd_cost"),
        decode_code("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        "prd_start_dt",
        F.col("_next_start").alias("prd_end_dt"))


def product_versions(bronze: DataFrame) -> DataFrame:
    """Product history: every version with its number, validity and current flag.

    Versions are numbered within the full delivered key in the same order
    that rebuilds the end dates, so ``valid_to`` is the next version's start
    and the open version is the one the product dimension uses.
    """
    ties = _asc(["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"])
    w = Window.partitionBy(natural_key("prd_key")).orderBy(
        F.col("prd_start_dt").asc_nulls_first(), *ties)
    return (clean_products(bronze.withColumn("_version", F.row_number().over(w)))
            .select(F.col("prd_key").alias("product_number"), "cat_id",
                    F.col("_version").cast("int").alias("version"), "prd_id", "prd_nm",
                    "prd_cost", "prd_line", F.col("prd_start_dt").alias("valid_from"),
                    F.col("prd_end_dt").alias("valid_to"),
                    F.col("prd_end_dt").isNull().alias("is_current")))


def clean_sales(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the integer dates and repair amount and price from each other.

    Both repairs read the raw values of the same line in one projection. No
    line is dropped and nothing shuffles. ``keep`` names extra delivered
    columns to carry along (e.g. the extract file).
    """
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return bronze.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_amount(s, q, p).alias("sls_sales"),
        F.col(q),
        repair_price(s, q, p).alias("sls_price"),
        *keep)


def clean_demographics(bronze: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Strip a leading NAS, null future birth dates, decode gender, stamp the load date."""
    cleaned = bronze.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        decode_code("gen", GENDER_CODES).alias("gen"))
    return stamp_load_date(cleaned, "createdate", as_of)


def clean_locations(bronze: DataFrame) -> DataFrame:
    """Remove hyphens from customer keys and standardize country names."""
    return bronze.select(remove_separator("cid", "-").alias("cid"),
                         standardize_country("cntry").alias("cntry"))


def clean_categories(bronze: DataFrame) -> DataFrame:
    """Categories pass through unchanged."""
    return bronze.select("id", "cat", "subcat", "maintenance")


def silver_frames(bronze: dict[str, DataFrame], as_of: date = DEFAULT_AS_OF
                  ) -> dict[str, DataFrame]:
    """All six Silver tables from the accepted Bronze rows, by feed name."""
    return {
        CUSTOMERS.name: clean_customers(bronze[CUSTOMERS.name]),
        PRODUCTS.name: clean_products(bronze[PRODUCTS.name]),
        SALES.name: clean_sales(bronze[SALES.name]),
        DEMOGRAPHICS.name: clean_demographics(bronze[DEMOGRAPHICS.name], as_of),
        LOCATIONS.name: clean_locations(bronze[LOCATIONS.name]),
        CATEGORIES.name: clean_categories(bronze[CATEGORIES.name]),
    }


def silver_from_feeds(spark: SparkSession, source_dir: str,
                      as_of: date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    return silver_frames(bronze_frames(spark, source_dir), as_of)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean CRM customers: one row per customer id."""
    return clean_customers(bronze_table(spark, source_dir, CUSTOMERS))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean CRM product versions with rebuilt validity intervals."""
    return clean_products(bronze_table(spark, source_dir, PRODUCTS))


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean CRM sales lines."""
    return clean_sales(bronze_table(spark, source_dir, SALES))


def silver_demographics(spark: SparkSession, source_dir: str,
                        as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Clean ERP demographics as of the run date."""
    return clean_demographics(bronze_table(spark, source_dir, DEMOGRAPHICS), as_of)


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP customer countries."""
    return clean_locations(bronze_table(spark, source_dir, LOCATIONS))


def product_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product version history with validity intervals."""
    return product_versions(bronze_table(spark, source_dir, PRODUCTS))


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP product categories, unchanged."""
    return clean_categories(bronze_table(spark, source_dir, CATEGORIES))


# Reference SQL (DuckDB dialect) over the raw feeds registered as views.
#: CTE list (without WITH): accepted Bronze rows and the six Silver tables,
#: named silver_<feed>. The run date is 2025-01-01.

SILVER_TABLES_SQL = ACCEPTED_FEEDS_SQL + """,
silver_crm_cust_info AS (
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single'
              WHEN 'M' THEN 'Married' ELSE 'N/A' END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female'
              WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
         cst_create_date
  FROM (SELECT *, row_number() OVER (
          PARTITION BY cst_id
          ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
                   cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                   cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
        FROM bronze_crm_cust_info) t
  WHERE rn = 1),
silver_crm_prd_info AS (
  SELECT prd_id, replace(substr(raw_key, 1, 5), '-', '_') AS cat_id,
         rtrim(substr(raw_key, 7), ' ') AS prd_key, prd_nm,
         coalesce(prd_cost, 0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'OtherSales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
         prd_start_dt, next_start AS prd_end_dt
  FROM (SELECT prd_id, prd_key AS raw_key, prd_nm, prd_cost, prd_line, prd_start_dt,
               lead(prd_start_dt) OVER (
                 PARTITION BY upper(rtrim(prd_key, ' '))
                 ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
                          prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                          prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
                          prd_end_dt ASC NULLS FIRST) AS next_start
        FROM bronze_crm_prd_info) t),
silver_crm_sales_details AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         CASE WHEN sls_order_dt BETWEEN 10000101 AND 99991231
              THEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE END AS sls_order_dt,
         CASE WHEN sls_ship_dt BETWEEN 10000101 AND 99991231
              THEN try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d')::DATE END AS sls_ship_dt,
         CASE WHEN sls_due_dt BETWEEN 10000101 AND 99991231
              THEN try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d')::DATE END AS sls_due_dt,
         CAST(CASE WHEN s IS NULL OR s <= 0 OR (e IS NOT NULL AND s <> e) THEN e ELSE s END
              AS DOUBLE) AS sls_sales,
         sls_quantity,
         CAST(CASE WHEN p <= 0 THEN abs(p)
                   WHEN p IS NULL OR (u IS NOT NULL AND p <> u) THEN u
                   ELSE p END AS DOUBLE) AS sls_price
  FROM (SELECT *, CAST(sls_sales AS BIGINT) AS s, CAST(sls_price AS BIGINT) AS p,
               CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) AS e,
               CASE WHEN sls_quantity <> 0
                    THEN CAST(sls_sales AS BIGINT) // CAST(sls_quantity AS BIGINT) END AS u
        FROM bronze_crm_sales_details) t),
silver_erp_cust_az12 AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
         CASE upper(trim(gen, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
              ELSE 'N/A' END AS gen,
         DATE '2025-01-01' AS createdate
  FROM bronze_erp_cust_az12),
silver_erp_loc_a101 AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
              WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              ELSE trim(cntry, ' ') END AS cntry
  FROM bronze_erp_loc_a101),
silver_erp_px_cat_g1v2 AS (
  SELECT id, cat, subcat, maintenance FROM bronze_erp_px_cat_g1v2)
"""


def _silver_sql(feed: str) -> str:
    return "WITH " + SILVER_TABLES_SQL + f" SELECT * FROM silver_{feed}"


SILVER_CUSTOMERS_SQL = _silver_sql("crm_cust_info")
SILVER_PRODUCTS_SQL = _silver_sql("crm_prd_info")
SILVER_SALES_SQL = _silver_sql("crm_sales_details")
SILVER_DEMOGRAPHICS_SQL = _silver_sql("erp_cust_az12")
SILVER_LOCATIONS_SQL = _silver_sql("erp_loc_a101")
SILVER_CATEGORIES_SQL = _silver_sql("erp_px_cat_g1v2")

PRODUCT_HISTORY_SCD2_SQL = "WITH " + ACCEPTED_FEEDS_SQL + """
SELECT rtrim(substr(prd_key, 7), ' ') AS product_number,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       row_number() OVER w::INTEGER AS version, prd_id, prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'OtherSales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
       prd_start_dt AS valid_from, lead(prd_start_dt) OVER w AS valid_to,
       lead(prd_start_dt) OVER w IS NULL AS is_current
FROM bronze_crm_prd_info
WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' '))
             ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
                      prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                      prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
                      prd_end_dt ASC NULLS FIRST)
"""
