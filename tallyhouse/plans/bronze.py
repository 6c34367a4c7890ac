"""Bronze: the six feeds as delivered, minus rows breaking the declared widths.

Nothing is trimmed, decoded or deduplicated here; repeated rows stay
repeated. Over-wide rows are quarantined (see :func:`load_rejects`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import row_counts
from tallyhouse.schemas import (
    CATEGORIES, CUSTOMERS, DEMOGRAPHICS, FEEDS, LOCATIONS, PRODUCTS, SALES, Feed)
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.widths import accepted, width_violations


def bronze_table(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    """Accepted rows of one feed, every column exactly as delivered."""
    return accepted(read_feed(spark, source_dir, feed), feed)


def bronze_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Accepted rows of all six feeds, by feed name."""
    return {f.name: bronze_table(spark, source_dir, f) for f in FEEDS}


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customer versions that fit the declared widths."""
    return bronze_table(spark, source_dir, CUSTOMERS)


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM product versions that fit the declared widths."""
    return bronze_table(spark, source_dir, PRODUCTS)


def bronze_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM sales lines that fit the declared widths; dates stay integers."""
    return bronze_table(spark, source_dir, SALES)


def bronze_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP birth dates and genders that fit the declared widths."""
    return bronze_table(spark, source_dir, DEMOGRAPHICS)


def bronze_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP customer countries that fit the declared widths."""
    return bronze_table(spark, source_dir, LOCATIONS)


def bronze_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP product categories that fit the declared widths."""
    return bronze_table(spark, source_dir, CATEGORIES)


def load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every over-wide value of every feed: feed, column_name, value, length, width."""
    parts = [width_violations(read_feed(spark, source_dir, f), f) for f in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def bronze_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted rows per feed: six rows, also when a count is zero."""
    return row_counts(bronze_frames(spark, source_dir))


# Reference SQL (DuckDB dialect) over the raw feeds registered as views under
# their own names. These state the same results declaratively and are used to
# test the DataFrame plans.

#: CTE list (without WITH) naming the accepted rows of each feed bronze_<feed>.
ACCEPTED_FEEDS_SQL = """
bronze_crm_cust_info AS (
  SELECT * FROM crm_cust_info
  WHERE coalesce(length(cst_key) <= 10, true) AND coalesce(length(cst_firstname) <= 25, true)
    AND coalesce(length(cst_lastname) <= 25, true)
    AND coalesce(length(cst_marital_status) <= 10, true) AND coalesce(length(cst_gndr) <= 10, true)),
bronze_crm_prd_info AS (
  SELECT * FROM crm_prd_info
  WHERE coalesce(length(prd_key) <= 25, true) AND coalesce(length(prd_nm) <= 50, true)
    AND coalesce(length(prd_line) <= 10, true)),
bronze_crm_sales_details AS (
  SELECT * FROM crm_sales_details
  WHERE coalesce(length(sls_ord_num) <= 25, true) AND coalesce(length(sls_prd_key) <= 25, true)),
bronze_erp_cust_az12 AS (
  SELECT * FROM erp_cust_az12
  WHERE coalesce(length(cid) <= 25, true) AND coalesce(length(gen) <= 10, true)),
bronze_erp_loc_a101 AS (
  SELECT * FROM erp_loc_a101
  WHERE coalesce(length(cid) <= 25, true) AND coalesce(length(cntry) <= 25, true)),
bronze_erp_px_cat_g1v2 AS (
  SELECT * FROM erp_px_cat_g1v2
  WHERE coalesce(length(id) <= 25, true) AND coalesce(length(cat) <= 25, true)
    AND coalesce(length(subcat) <= 25, true) AND coalesce(length(maintenance) <= 25, true))
"""

BRONZE_ROW_COUNTS_SQL = "WITH " + ACCEPTED_FEEDS_SQL + """
SELECT 'crm_cust_info' AS table_name, count(*)::BIGINT AS row_count FROM bronze_crm_cust_info
UNION ALL SELECT 'crm_prd_info', count(*) FROM bronze_crm_prd_info
UNION ALL SELECT 'crm_sales_details', count(*) FROM bronze_crm_sales_details
UNION ALL SELECT 'erp_cust_az12', count(*) FROM bronze_erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', count(*) FROM bronze_erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM bronze_erp_px_cat_g1v2
"""


def _bronze_sql(feed: str) -> str:
    return "WITH " + ACCEPTED_FEEDS_SQL + f" SELECT * FROM bronze_{feed}"


BRONZE_CUSTOMERS_SQL = _bronze_sql("crm_cust_info")
BRONZE_PRODUCTS_SQL = _bronze_sql("crm_prd_info")
BRONZE_SALES_SQL = _bronze_sql("crm_sales_details")
BRONZE_DEMOGRAPHICS_SQL = _bronze_sql("erp_cust_az12")
BRONZE_LOCATIONS_SQL = _bronze_sql("erp_loc_a101")
BRONZE_CATEGORIES_SQL = _bronze_sql("erp_px_cat_g1v2")


def _rejects_sql() -> str:
    parts = []
    for f in FEEDS:
        for col, width in f.widths.items():
            parts.append(
                f"SELECT '{f.name}' AS feed, '{col}' AS column_name, {col} AS value, "
                f"length({col})::INTEGER AS length, {width} AS width "
                f"FROM {f.name} WHERE length({col}) > {width}")
    return "\nUNION ALL ".join(parts)


LOAD_REJECTS_SQL = _rejects_sql()
