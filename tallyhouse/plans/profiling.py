"""Data-quality profiles of the raw feeds and of the cleansing rules.

These explain *why* the warehouse looks the way it does: which raw spellings
map to which labels, which dates and amounts the cleansing rewrites, which
rows were delivered twice and which keys fail to link across systems.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.functions.dates import parse_int_date
from tallyhouse.functions.money import repair_amount, repair_price
from tallyhouse.functions.text import (
    COUNTRY_ALIASES, GENDER_CODES, MARITAL_STATUS_CODES, PRODUCT_LINE_CODES, decode_code,
    natural_key, standardize_country, strip_prefix)
from tallyhouse.operators.joins import lookup_keys
from tallyhouse.plans.bronze import ACCEPTED_FEEDS_SQL, bronze_frames, bronze_table
from tallyhouse.plans.gold import GOLD_TABLES_SQL, build_star
from tallyhouse.plans.silver import SILVER_TABLES_SQL, silver_frames
from tallyhouse.schemas import (
    CUSTOMERS, DEMOGRAPHICS, FEEDS, LOCATIONS, PRODUCTS, SALES, SALES_BUSINESS_COLUMNS)
from tallyhouse.sources.feeds import read_feed

#: Coded columns and the rule that decodes each: (feed, column, rule).
CODE_COLUMNS = [
    (CUSTOMERS, "cst_marital_status", lambda c: decode_code(c, MARITAL_STATUS_CODES)),
    (CUSTOMERS, "cst_gndr", lambda c: decode_code(c, GENDER_CODES)),
    (PRODUCTS, "prd_line", lambda c: decode_code(c, PRODUCT_LINE_CODES)),
    (DEMOGRAPHICS, "gen", lambda c: decode_code(c, GENDER_CODES)),
    (LOCATIONS, "cntry", standardize_country),
]

DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def repeated_lines(bronze_sales: DataFrame) -> DataFrame:
    """Sales lines delivered two or more times, with the number of extract files."""
    return (bronze_sales.groupBy(*SALES_BUSINESS_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("src_file").alias("files"))
            .filter(F.col("n") >= 2))


def code_inventory(bronze: dict[str, DataFrame]) -> DataFrame:
    """Each delivered spelling of each coded column with its count and decoded label."""
    parts = []
    for feed, col, rule in CODE_COLUMNS:
        parts.append(bronze[feed.name].groupBy(F.col(col).alias("raw_value"))
                     .agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(feed.name).alias("feed"), F.lit(col).alias("column_name"),
                             "raw_value", "n", rule(F.col("raw_value")).alias("decoded")))
    return reduce(DataFrame.unionByName, parts)


def unreadable_dates(bronze_sales: DataFrame) -> DataFrame:
    """Non-null integer dates that are not a valid ``yyyymmdd``, per column and value."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                               parse_int_date(c).isNull().alias("bad"))
                      for c in DATE_COLUMNS])
    return (bronze_sales.select(F.inline(F.filter(
                cells, lambda x: x["raw_value"].isNotNull() & x["bad"])))
            .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n")))


def repair_outcomes(bronze_sales: DataFrame) -> DataFrame:
    """Lines per (amount rule, price rule) applied by the cleansing."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    new_s = repair_amount(s, q, p)
    new_p = repair_price(s, q, p)
    sales_rule = (F.when(new_s.isNull(), "null")
                  .when(s.isNull() | (new_s != s.cast("double")), "recomputed")
                  .otherwise("kept"))
    price_rule = (F.when(new_p.isNull(), "null")
                  .when(p <= 0, "absolute")
                  .when(p.isNull() | (new_p != p.cast("double")), "derived")
                  .otherwise("kept"))
    return (bronze_sales.groupBy(sales_rule.alias("sales_rule"), price_rule.alias("price_rule"))
            .agg(F.count(F.lit(1)).alias("n")))


def births_after(bronze_demo: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """ERP rows whose birth date lies after the run date, with the cleaned id."""
    return (bronze_demo.filter(F.col("bdate") > F.lit(as_of))
            .select(strip_prefix("cid", "NAS").alias("cid"), "bdate"))


def passthrough_countries(bronze_loc: DataFrame) -> DataFrame:
    """Trimmed country spellings the standardization leaves unchanged, with counts."""
    t = F.trim(F.col("cntry"))
    codes = list(COUNTRY_ALIASES)
    return (bronze_loc.select(t.alias("cntry"))
            .filter(F.col("cntry").isNotNull() & (F.col("cntry") != "")
                    & ~F.upper(F.col("cntry")).isin(codes))
            .groupBy("cntry").agg(F.count(F.lit(1)).alias("n")))


def conflicting_genders(ci: DataFrame, ca: DataFrame) -> DataFrame:
    """Matched CRM/ERP customer pairs whose known genders disagree."""
    known = ["Male", "Female"]
    demo = ca.select(natural_key("cid").alias("_k"), F.col("gen").alias("erp_gender"))
    crm = ci.select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"),
                    natural_key("cst_key").alias("_ck"))
    return (crm.join(demo, crm["_ck"] == demo["_k"])
            .filter(F.col("crm_gender").isin(known) & F.col("erp_gender").isin(known)
                    & (F.col("crm_gender") != F.col("erp_gender")))
            .select("cst_id", "cst_key", "crm_gender", "erp_gender"))


def orphan_erp_rows(ci: DataFrame, ca: DataFrame, la: DataFrame) -> DataFrame:
    """ERP demographics and location rows that belong to no CRM customer."""
    keys = ci.select(natural_key("cst_key").alias("_k")).filter(F.col("_k").isNotNull())
    parts = []
    for source, df in (("erp_cust_az12", ca), ("erp_loc_a101", la)):
        rows = df.select(F.lit(source).alias("source"), "cid",
                         natural_key("cid").alias("_rk"))
        parts.append(rows.join(keys, rows["_rk"] == keys["_k"], "left_anti")
                     .select("source", "cid"))
    return reduce(DataFrame.unionByName, parts)


def _has_key(df: DataFrame, keys: DataFrame, key: Column, name: str) -> DataFrame:
    distinct_keys = keys.select(natural_key("cid").alias("_k")).filter(
        F.col("_k").isNotNull()).distinct().withColumn(name, F.lit(True))
    return lookup_keys(df, distinct_keys, key, F.col("_k"), [name])


def source_coverage(ci: DataFrame, ca: DataFrame, la: DataFrame) -> DataFrame:
    """CRM customers counted by whether each ERP feed knows them."""
    key = natural_key("cst_key")
    flagged = _has_key(_has_key(ci, ca, key, "has_demographics"), la, key, "has_location")
    return (flagged.groupBy(F.coalesce("has_demographics", F.lit(False)).alias("has_demographics"),
                            F.coalesce("has_location", F.lit(False)).alias("has_location"))
            .agg(F.count(F.lit(1)).alias("customers")))


def orphan_reasons(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines missing a product or customer in the dimensions, by reason."""
    pkeys = (products.select(natural_key("product_number").alias("_pk")).distinct()
             .filter(F.col("_pk").isNotNull()).withColumn("_has_p", F.lit(True)))
    ckeys = (customers.select(F.col("customer_id").alias("_ck")).distinct()
             .filter(F.col("_ck").isNotNull()).withColumn("_has_c", F.lit(True)))
    flagged = lookup_keys(sales, pkeys, natural_key("sls_prd_key"), F.col("_pk"), ["_has_p"])
    flagged = lookup_keys(flagged, ckeys, F.col("sls_cust_id"), F.col("_ck"), ["_has_c"])
    reasons = F.array(
        F.when(F.col("_has_p").isNull(),
               F.when(F.col("sls_prd_key").isNull(), "no_product_key")
               .otherwise("unknown_product")),
        F.when(F.col("_has_c").isNull(),
               F.when(F.col("sls_cust_id").isNull(), "no_customer_id")
               .otherwise("unknown_customer")))
    return (flagged.select(F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
                           "sls_sales")
            .groupBy("reason").agg(F.count(F.lit(1)).alias("lines"),
                                   F.sum("sls_sales").alias("amount")))


def null_profile(df: DataFrame, feed_name: str) -> DataFrame:
    """rows, nulls, blanks and exact distinct values of every column of one feed.

    Each column's values are counted as texts, in rows of their own. Counting the distinct
    values of all columns at once would keep a row as wide as the feed for every value.
    """
    fields = df.schema.fields
    position = F.col("position")
    values = (df.select(F.posexplode(F.array(*[F.col(f.name).cast("string") for f in fields]))
                        .alias("position", "value"))
              .groupBy("position", "value").agg(F.count(F.lit(1)).alias("n")))
    # A feed without rows still has its columns.
    columns = df.sparkSession.range(len(fields)).select(
        F.col("id").cast("int").alias("position"), F.lit(None).cast("string").alias("value"),
        F.lit(0).cast("bigint").alias("n"))
    is_text = position.isin([i for i, f in enumerate(fields)
                             if isinstance(f.dataType, T.StringType)])

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    names = F.array(*[F.lit(f.name) for f in fields])
    return (values.unionByName(columns).groupBy("position")
            .agg(F.sum("n").alias("rows"),
                 rows_where(F.col("value").isNull()).alias("nulls"),
                 rows_where(is_text & (F.trim("value") == "")).alias("blanks"),
                 F.count("value").alias("distinct_values"))
            .select(F.lit(feed_name).alias("feed"),
                    F.element_at(names, position + 1).alias("column_name"),
                    "rows", "nulls", "blanks", "distinct_values"))


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines delivered more than once."""
    return repeated_lines(bronze_table(spark, source_dir, SALES))


def raw_code_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered code spelling with its count and label."""
    return code_inventory(bronze_frames(spark, source_dir))


def invalid_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer sales dates that cannot be read."""
    return unreadable_dates(bronze_table(spark, source_dir, SALES))


def sales_amount_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the cleansing treated amounts and prices."""
    return repair_outcomes(bronze_table(spark, source_dir, SALES))


def future_birthdates(spark: SparkSession, source_dir: str,
                      as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """ERP birth dates after the run date."""
    return births_after(bronze_table(spark, source_dir, DEMOGRAPHICS), as_of)


def unmapped_country_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country spellings passed through unchanged."""
    return passthrough_countries(bronze_table(spark, source_dir, LOCATIONS))


def gender_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose CRM and ERP genders disagree."""
    s = silver_frames(bronze_frames(spark, source_dir))
    return conflicting_genders(s[CUSTOMERS.name], s[DEMOGRAPHICS.name])


def unmatched_erp_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP rows without a CRM customer."""
    s = silver_frames(bronze_frames(spark, source_dir))
    return orphan_erp_rows(s[CUSTOMERS.name], s[DEMOGRAPHICS.name], s[LOCATIONS.name])


def customer_source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customers by ERP coverage."""
    s = silver_frames(bronze_frames(spark, source_dir))
    return source_coverage(s[CUSTOMERS.name], s[DEMOGRAPHICS.name], s[LOCATIONS.name])


def orphan_sales_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines missing a dimension row, by reason."""
    s = silver_frames(bronze_frames(spark, source_dir))
    star = build_star(s)
    return orphan_reasons(s[SALES.name], star.dim_products, star.dim_customers)


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null, blank and distinct counts of every raw column, rejected rows included."""
    parts = [null_profile(read_feed(spark, source_dir, f), f.name) for f in FEEDS]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) over the raw feeds registered as views.

DUPLICATE_SALES_LINES_SQL = "WITH " + ACCEPTED_FEEDS_SQL + """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price, count(*)::BIGINT AS n,
       count(DISTINCT src_file)::BIGINT AS files
FROM bronze_crm_sales_details
GROUP BY ALL HAVING count(*) >= 2
"""

RAW_CODE_INVENTORY_SQL = "WITH " + ACCEPTED_FEEDS_SQL + """
SELECT 'crm_cust_info' AS feed, 'cst_marital_status' AS column_name,
       cst_marital_status AS raw_value, count(*)::BIGINT AS n,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single'
            WHEN 'M' THEN 'Married' ELSE 'N/A' END AS decoded
FROM bronze_crm_cust_info GROUP BY cst_marital_status
UNION ALL
SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, count(*),
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'N/A' END
FROM bronze_crm_cust_info GROUP BY cst_gndr
UNION ALL
SELECT 'crm_prd_info', 'prd_line', prd_line, count(*),
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'OtherSales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END
FROM bronze_crm_prd_info GROUP BY prd_line
UNION ALL
SELECT 'erp_cust_az12', 'gen', gen, count(*),
       CASE upper(trim(gen, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'N/A' END
FROM bronze_erp_cust_az12 GROUP BY gen
UNION ALL
SELECT 'erp_loc_a101', 'cntry', cntry, count(*),
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END
FROM bronze_erp_loc_a101 GROUP BY cntry
"""


def _invalid_date_sql(col: str) -> str:
    return (f"SELECT '{col}' AS column_name, {col} AS raw_value, count(*)::BIGINT AS n "
            f"FROM bronze_crm_sales_details WHERE {col} IS NOT NULL AND "
            f"(NOT ({col} BETWEEN 10000101 AND 99991231) OR "
            f"try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') IS NULL) GROUP BY {col}")


INVALID_SALES_DATES_SQL = "WITH " + ACCEPTED_FEEDS_SQL + "\nUNION ALL ".join(
    _invalid_date_sql(c) for c in DATE_COLUMNS)

SALES_AMOUNT_REPAIRS_SQL = "WITH " + ACCEPTED_FEEDS_SQL + """,
r AS (SELECT s, p,
             CAST(CASE WHEN s IS NULL OR s <= 0 OR (e IS NOT NULL AND s <> e) THEN e ELSE s END
                  AS DOUBLE) AS ns,
             CAST(CASE WHEN p <= 0 THEN abs(p)
                       WHEN p IS NULL OR (u IS NOT NULL AND p <> u) THEN u ELSE p END
                  AS DOUBLE) AS np
      FROM (SELECT CAST(sls_sales AS BIGINT) AS s, CAST(sls_price AS BIGINT) AS p,
                   CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) AS e,
                   CASE WHEN sls_quantity <> 0
                        THEN CAST(sls_sales AS BIGINT) // CAST(sls_quantity AS BIGINT) END AS u
            FROM bronze_crm_sales_details) t)
SELECT CASE WHEN ns IS NULL THEN 'null'
            WHEN s IS NULL OR ns <> CAST(s AS DOUBLE) THEN 'recomputed' ELSE 'kept' END
         AS sales_rule,
       CASE WHEN np IS NULL THEN 'null' WHEN p <= 0 THEN 'absolute'
            WHEN p IS NULL OR np <> CAST(p AS DOUBLE) THEN 'derived' ELSE 'kept' END
         AS price_rule,
       count(*)::BIGINT AS n
FROM r GROUP BY 1, 2
"""

FUTURE_BIRTHDATES_SQL = "WITH " + ACCEPTED_FEEDS_SQL + """
SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid, bdate
FROM bronze_erp_cust_az12 WHERE bdate > DATE '2025-01-01'
"""

UNMAPPED_COUNTRY_VALUES_SQL = "WITH " + ACCEPTED_FEEDS_SQL + """
SELECT trim(cntry, ' ') AS cntry, count(*)::BIGINT AS n
FROM bronze_erp_loc_a101
WHERE cntry IS NOT NULL AND trim(cntry, ' ') <> ''
  AND upper(trim(cntry, ' ')) NOT IN ('DE', 'US', 'USA')
GROUP BY 1
"""

GENDER_CONFLICTS_SQL = "WITH " + SILVER_TABLES_SQL + """
SELECT ci.cst_id, ci.cst_key, ci.cst_gndr AS crm_gender, ca.gen AS erp_gender
FROM silver_crm_cust_info ci
JOIN silver_erp_cust_az12 ca ON upper(rtrim(ca.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))
WHERE ci.cst_gndr IN ('Male', 'Female') AND ca.gen IN ('Male', 'Female')
  AND ci.cst_gndr <> ca.gen
"""

UNMATCHED_ERP_CUSTOMERS_SQL = "WITH " + SILVER_TABLES_SQL + """
SELECT 'erp_cust_az12' AS source, cid FROM silver_erp_cust_az12 e
WHERE NOT EXISTS (SELECT 1 FROM silver_crm_cust_info ci
                  WHERE upper(rtrim(ci.cst_key, ' ')) = upper(rtrim(e.cid, ' ')))
UNION ALL
SELECT 'erp_loc_a101', cid FROM silver_erp_loc_a101 e
WHERE NOT EXISTS (SELECT 1 FROM silver_crm_cust_info ci
                  WHERE upper(rtrim(ci.cst_key, ' ')) = upper(rtrim(e.cid, ' ')))
"""

CUSTOMER_SOURCE_COVERAGE_SQL = "WITH " + SILVER_TABLES_SQL + """
SELECT EXISTS (SELECT 1 FROM silver_erp_cust_az12 ca
               WHERE upper(rtrim(ca.cid, ' ')) = upper(rtrim(ci.cst_key, ' ')))
         AS has_demographics,
       EXISTS (SELECT 1 FROM silver_erp_loc_a101 la
               WHERE upper(rtrim(la.cid, ' ')) = upper(rtrim(ci.cst_key, ' ')))
         AS has_location,
       count(*)::BIGINT AS customers
FROM silver_crm_cust_info ci GROUP BY 1, 2
"""

ORPHAN_SALES_BY_REASON_SQL = "WITH " + GOLD_TABLES_SQL + """,
flags AS (
  SELECT s.sls_prd_key, s.sls_cust_id, s.sls_sales,
         EXISTS (SELECT 1 FROM dim_products p
                 WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
           AS has_p,
         EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id) AS has_c
  FROM silver_crm_sales_details s),
r AS (SELECT CASE WHEN sls_prd_key IS NULL THEN 'no_product_key' ELSE 'unknown_product' END
               AS reason, sls_sales FROM flags WHERE NOT has_p
      UNION ALL
      SELECT CASE WHEN sls_cust_id IS NULL THEN 'no_customer_id' ELSE 'unknown_customer' END,
             sls_sales FROM flags WHERE NOT has_c)
SELECT reason, count(*)::BIGINT AS lines, sum(sls_sales) AS amount FROM r GROUP BY 1
"""


def _profile_sql() -> str:
    parts = []
    for f in FEEDS:
        for field in f.schema.fields:
            c = field.name
            blank = (f"count(*) FILTER (WHERE trim({c}, ' ') = '')"
                     if isinstance(field.dataType, T.StringType) else "0")
            parts.append(
                f"SELECT '{f.name}' AS feed, '{c}' AS column_name, count(*)::BIGINT AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
                f"({blank})::BIGINT AS blanks, "
                f"count(DISTINCT {c})::BIGINT AS distinct_values FROM {f.name}")
    return "\nUNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql()
