"""Analytics marts over the star schema and the clean sales lines.

Fact rows count as they are: repeated lines and join fan-out are included.
Aggregations rely on Spark's partial (map-side) aggregation, so a hot
customer or product is reduced before any shuffle; distinct counts are
planned as two-phase aggregates keyed by the distinct value, which spreads a
hot group's work over many tasks. Counts of distinct orders shuffle the lines
by order first: an order has few lines, so reducing them before would save
little and take memory for every order of a task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.functions.dates import age_in_years, month_start
from tallyhouse.functions.text import natural_key
from tallyhouse.operators.aggregates import equal_groups, running_total, spread_groups
from tallyhouse.operators.joins import lookup_keys, point_in_time_join
from tallyhouse.plans.gold import GOLD_TABLES_SQL, StarSchema, star_from_feeds
from tallyhouse.plans.silver import SILVER_TABLES_SQL, silver_products, silver_sales

#: English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

#: Upper bounds (exclusive) of the customer age bands, with their labels.
AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]
OLDEST_BAND = "65+"
UNKNOWN_BAND = "unknown"


def _sum_or_null(c: str) -> Column:
    return F.sum(F.col(c))


def with_product(star: StarSchema, cols: list[str], fact: DataFrame | None = None
                 ) -> DataFrame:
    """Fact rows with ``cols`` of their dim_products row (NULL without one)."""
    if fact is None and star.fact_with is not None:
        return star.fact_with(cols, ())
    return lookup_keys(fact if fact is not None else star.fact_sales, star.dim_products,
                       F.col("product_key"), F.col("product_key"), cols,
                       dim_rows=star.product_rows)


def with_customer(star: StarSchema, cols: list[str], fact: DataFrame | None = None
                  ) -> DataFrame:
    """Fact rows with ``cols`` of their dim_customers row (NULL without one)."""
    if fact is None and star.fact_with is not None:
        return star.fact_with((), cols)
    return lookup_keys(fact if fact is not None else star.fact_sales, star.dim_customers,
                       F.col("customer_key"), F.col("customer_key"), cols,
                       dim_rows=star.customer_rows)


def monthly_category_sales(star: StarSchema) -> DataFrame:
    """Lines, orders, units and revenue per (order month, product category)."""
    rows = (with_product(star, ["category"])
            .withColumn("order_month", month_start("order_date")))
    return (spread_groups(rows, "order_month", "category", "order_number")
            .groupBy("order_month", "category")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_number").alias("orders"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("sales_amount").alias("revenue")))


def yearly_country_sales(star: StarSchema) -> DataFrame:
    """Lines, distinct customers and revenue per (customer country, order year)."""
    return (with_customer(star, ["country"])
            .groupBy("country", F.year("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("customer_key").alias("customers"),
                 F.sum("sales_amount").alias("revenue")))


def top_products(star: StarSchema, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue current products per category.

    Revenue is aggregated per product first (map-side), then joined to the
    dimension; the rank filter lets Spark keep only ``k`` rows per category
    in each task before the window shuffle.
    """
    revenue = (star.fact_sales.filter(F.col("product_key").isNotNull())
               .groupBy("product_key").agg(F.sum("sales_amount").alias("revenue"))
               .filter(F.col("revenue").isNotNull()))
    ranked = lookup_keys(revenue, star.dim_products, F.col("product_key"),
                         F.col("product_key"), ["category", "product_number", "product_name"],
                         dim_rows=star.product_rows)
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(),
                                               F.col("product_key").asc())
    return (ranked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("category", "rank", "product_key", "product_number", "product_name",
                    "revenue"))


def customer_summary(star: StarSchema) -> DataFrame:
    """Orders, lines, revenue and first/last order date per customer key."""
    rows = star.fact_sales.filter(F.col("customer_key").isNotNull())
    per_customer = (spread_groups(rows, "customer_key", "order_number")
                    .groupBy("customer_key")
                    .agg(F.count_distinct("order_number").alias("orders"),
                         F.count(F.lit(1)).alias("lines"),
                         F.sum("sales_amount").alias("revenue"),
                         F.min("order_date").alias("first_order"),
                         F.max("order_date").alias("last_order")))
    return with_customer(star, ["customer_id"], per_customer).select(
        "customer_key", "customer_id", "orders", "lines", "revenue", "first_order",
        "last_order")


def roll_up_orders(sales: DataFrame) -> DataFrame:
    """One header per order number from clean sales lines."""
    return sales.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        F.min("sls_cust_id").alias("customer_id"),
        F.count_distinct("sls_cust_id").alias("customers"),
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("last_ship_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").cast("bigint").alias("units"),
        F.sum("sls_sales").alias("amount"))


def monthly_shipping_lag(sales: DataFrame) -> DataFrame:
    """Lag between order and ship dates per order month, early shipments counted."""
    lag = F.datediff("sls_ship_dt", "sls_order_dt")
    return (sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
            .groupBy(month_start("sls_order_dt").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg(lag).alias("avg_lag_days"),
                 F.max(lag).cast("int").alias("max_lag_days"),
                 F.count(F.when(lag < 0, 1)).alias("early_lines")))


def shipped_late(sales: DataFrame) -> DataFrame:
    """Lines shipped after their due date, with the days late."""
    return (sales.filter(F.col("sls_ship_dt") > F.col("sls_due_dt"))
            .select(F.col("sls_ord_num").alias("order_number"),
                    F.col("sls_prd_key").alias("product_key"),
                    F.col("sls_cust_id").alias("customer_id"),
                    F.col("sls_order_dt").alias("order_date"),
                    F.col("sls_ship_dt").alias("shipping_date"),
                    F.col("sls_due_dt").alias("due_date"),
                    F.datediff("sls_ship_dt", "sls_due_dt").cast("int").alias("days_late")))


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull() | (age < 0), F.lit(UNKNOWN_BAND))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def sales_per_age_band(star: StarSchema) -> DataFrame:
    """Lines, customers and revenue per customer age band at order time."""
    rows = with_customer(star, ["birthdate"])
    return (rows.groupBy(age_band(age_in_years("birthdate", "order_date")).alias("band"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("customer_key").alias("customers"),
                 F.sum("sales_amount").alias("revenue")))


def rfm(star: StarSchema, as_of: date = DEFAULT_AS_OF, groups: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per customer, scored in quintiles.

    Quintiles are equal-size groups in a global order; they are computed from
    dense positions (range partitioning) instead of a single-partition
    ``ntile`` window.
    """
    rows = star.fact_sales.filter(F.col("customer_key").isNotNull())
    measures = (spread_groups(rows, "customer_key", "order_number")
                .groupBy("customer_key")
                .agg(F.max("order_date").alias("_last"),
                     F.count_distinct("order_number").alias("frequency"),
                     F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("monetary"))
                .filter(F.col("_last").isNotNull())
                .select("customer_key",
                        F.datediff(F.lit(as_of), F.col("_last")).cast("int")
                        .alias("recency_days"),
                        "frequency", "monetary"))
    tie = F.col("customer_key")
    scored = equal_groups(measures, -F.col("recency_days"), tie, groups, "r_score")
    scored = equal_groups(scored, F.col("frequency"), tie, groups, "f_score")
    scored = equal_groups(scored, F.col("monetary"), tie, groups, "m_score")
    return scored.select("customer_key", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def cohorts(star: StarSchema) -> DataFrame:
    """Customers active per (first-order month, months since) with retention."""
    active = (star.fact_sales
              .filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_key", month_start("order_date").alias("month"))
              .distinct())
    first = F.min("month").over(Window.partitionBy("customer_key"))
    offset = ((F.year("month") - F.year("cohort_month")) * 12
              + F.month("month") - F.month("cohort_month"))
    counts = (active.withColumn("cohort_month", first)
              .groupBy("cohort_month", offset.cast("int").alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("customers") / F.col("cohort_size"))
            .select("cohort_month", "month_offset", "customers", "cohort_size", "retention"))


def repeat_rate(star: StarSchema) -> DataFrame:
    """Share of each year's buying customers with two or more orders that year."""
    rows = (star.fact_sales
            .filter(F.col("customer_key").isNotNull() & F.col("order_number").isNotNull()
                    & F.col("order_date").isNotNull())
            .withColumn("order_year", F.year("order_date")))
    per_customer = (spread_groups(rows, "order_year", "customer_key", "order_number")
                    .groupBy("order_year", "customer_key")
                    .agg(F.count_distinct("order_number").alias("_orders")))
    return (per_customer.groupBy("order_year")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("_orders") >= 2, 1)).alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")))


def cumulative_revenue(star: StarSchema) -> DataFrame:
    """Daily and running revenue per customer over its order days."""
    daily = (star.fact_sales
             .filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
             .groupBy("customer_key", "order_date")
             .agg(F.sum(F.coalesce(F.col("sales_amount"), F.lit(0.0))).alias("day_revenue")))
    return running_total(daily, ["customer_key"], [F.col("order_date")], "day_revenue",
                         "cumulative_revenue")


def category_growth(star: StarSchema) -> DataFrame:
    """Yearly revenue per category and growth over the previous year."""
    yearly = (with_product(star, ["category"])
              .filter(F.col("order_date").isNotNull())
              .groupBy("category", F.year("order_date").alias("order_year"))
              .agg(F.sum(F.coalesce(F.col("sales_amount"), F.lit(0.0))).alias("revenue")))
    # A window over the few totals; joining them with themselves would build the fact twice.
    year_before = Window.partitionBy("category").orderBy("order_year").rangeBetween(-1, -1)
    compared = yearly.withColumn("prior_revenue", F.max("revenue").over(year_before))
    growth = F.when(F.col("prior_revenue").isNotNull() & (F.col("prior_revenue") != 0),
                    F.col("revenue") / F.col("prior_revenue") - 1)
    return compared.select("category", "order_year", "revenue", "prior_revenue",
                         growth.alias("growth"))


def margins(star: StarSchema) -> DataFrame:
    """Units, revenue, cost and margin per current product."""
    per_product = (star.fact_sales.filter(F.col("product_key").isNotNull())
                   .groupBy("product_key")
                   .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint")
                        .alias("units"),
                        F.sum(F.coalesce(F.col("sales_amount"), F.lit(0.0))).alias("revenue")))
    rows = lookup_keys(per_product, star.dim_products, F.col("product_key"),
                       F.col("product_key"), ["product_number", "cost"],
                       dim_rows=star.product_rows)
    cost_total = (F.col("units") * F.col("cost")).cast("double")
    margin = F.col("revenue") - F.col("cost_total")
    return (rows.withColumn("cost_total", cost_total)
            .withColumn("margin", margin)
            .withColumn("margin_rate",
                        F.when(F.col("revenue") != 0, F.col("margin") / F.col("revenue")))
            .select("product_key", "product_number", "units", "revenue", "cost_total",
                    "margin", "margin_rate"))


def sales_at_order_date(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each clean sales line with the product version valid on its order date."""
    matched = point_in_time_join(
        sales, products, natural_key("sls_prd_key"), natural_key("prd_key"),
        F.col("sls_order_dt"), "prd_start_dt", "prd_end_dt",
        ["prd_id", "cat_id", "prd_cost"])
    return matched.select(F.col("sls_ord_num").alias("order_number"),
                          F.col("sls_prd_key").alias("product_number"),
                          F.col("sls_order_dt").alias("order_date"),
                          "prd_id", "cat_id", "prd_cost",
                          F.col("sls_sales").alias("sales_amount"),
                          F.col("sls_quantity").alias("quantity"))


def calendar(sales: DataFrame) -> DataFrame:
    """One row per day between the first and last valid order date.

    The two bounds are one aggregate row; the days are generated by a
    distributed ``range`` rather than exploded in a single task.
    """
    spark = sales.sparkSession
    bounds = sales.agg(F.min("sls_order_dt").alias("lo"), F.max("sls_order_dt").alias("hi")
                       ).first()
    if bounds["lo"] is None:
        days = spark.range(0).select(F.lit(None).cast("date").alias("date"))
    else:
        n = (bounds["hi"] - bounds["lo"]).days + 1
        days = spark.range(n).select(F.date_add(F.lit(bounds["lo"]), F.col("id").cast("int"))
                                     .alias("date"))
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    d = F.col("date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("date_key"),
        d.alias("date"), F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.month(d).alias("month"), F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("iso_weekday"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.element_at(names, F.month(d)).alias("month_name"))


def monthly_line_sales(star: StarSchema) -> DataFrame:
    """Lines, units and revenue per (order month, decoded product line)."""
    return (with_product(star, ["product_line"])
            .groupBy(month_start("order_date").alias("order_month"), "product_line")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("sales_amount").alias("revenue")))


def sales_with_customer_version(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Each clean sales line with the customer version valid on its order date.

    A version is valid from its create date up to the next version's; a
    version without a create date never matches. Lines with no valid version
    keep NULL version fields.
    """
    matched = point_in_time_join(
        sales, history, F.col("sls_cust_id"), F.col("cst_id"), F.col("sls_order_dt"),
        "valid_from", "valid_to",
        ["version", "cst_key", "cst_marital_status", "cst_gndr"])
    return matched.select(F.col("sls_ord_num").alias("order_number"),
                          F.col("sls_cust_id").alias("customer_id"),
                          F.col("sls_order_dt").alias("order_date"), "version",
                          F.col("cst_key").alias("customer_number"),
                          F.col("cst_marital_status").alias("marital_status"),
                          F.col("cst_gndr").alias("gender"),
                          F.col("sls_sales").alias("sales_amount"))


def copurchase_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of products bought in the same order, in at least ``min_orders`` orders.

    Products are first reduced to one row per (order, product). A pair can
    only reach the support if both of its products do, so products in fewer
    than ``min_orders`` orders are pruned before the self-join on the order
    number; the join then emits pairs only among supported products of the
    same order. The reduced rows are stored once, as several steps read them.
    """
    from tallyhouse.operators.itemsets import pair_support
    baskets = (sales.select(F.col("sls_ord_num").alias("basket"),
                            natural_key("sls_prd_key").alias("item"))
               .filter(F.col("basket").isNotNull() & F.col("item").isNotNull())
               .distinct().checkpoint())
    return pair_support(baskets, min_orders).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("support").alias("orders"))


def sales_by_month_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per product category."""
    return monthly_category_sales(star_from_feeds(spark, source_dir))


def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per customer country."""
    return yearly_country_sales(star_from_feeds(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best-selling current products per category."""
    return top_products(star_from_feeds(spark, source_dir))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer orders, lines, revenue and order date range."""
    return customer_summary(star_from_feeds(spark, source_dir))


def order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One header per order number."""
    return roll_up_orders(silver_sales(spark, source_dir))


def shipping_lag_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly shipping lag statistics."""
    return monthly_shipping_lag(silver_sales(spark, source_dir))


def late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines shipped after their due date."""
    return shipped_late(silver_sales(spark, source_dir))


def sales_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per customer age band at order time."""
    return sales_per_age_band(star_from_feeds(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
               ) -> DataFrame:
    """RFM quintile scores per customer."""
    return rfm(star_from_feeds(spark, source_dir, as_of), as_of)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of first-order cohorts."""
    return cohorts(star_from_feeds(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly share of repeat customers."""
    return repeat_rate(star_from_feeds(spark, source_dir))


def product_copurchase_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought together in at least three orders."""
    return copurchase_pairs(silver_sales(spark, source_dir))


def customer_cumulative_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running revenue per customer."""
    return cumulative_revenue(star_from_feeds(spark, source_dir))


def category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly category revenue with year-over-year growth."""
    return category_growth(star_from_feeds(spark, source_dir))


def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin per current product."""
    return margins(star_from_feeds(spark, source_dir))


def fact_sales_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with the product version valid at order time."""
    return sales_at_order_date(silver_sales(spark, source_dir),
                               silver_products(spark, source_dir))


def sales_by_product_line_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per product line."""
    return monthly_line_sales(star_from_feeds(spark, source_dir))


def fact_sales_customer_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with the customer version valid at order time."""
    from tallyhouse.plans.customers import version_history
    from tallyhouse.plans.bronze import bronze_table
    from tallyhouse.schemas import CUSTOMERS
    return sales_with_customer_version(
        silver_sales(spark, source_dir),
        version_history(bronze_table(spark, source_dir, CUSTOMERS)))


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar covering the order dates."""
    return calendar(silver_sales(spark, source_dir))


# Reference SQL (DuckDB dialect) over the raw feeds registered as views.

SALES_BY_MONTH_CATEGORY_SQL = "WITH " + GOLD_TABLES_SQL + """
SELECT date_trunc('month', f.order_date)::DATE AS order_month, p.category,
       count(*)::BIGINT AS lines, count(DISTINCT f.order_number)::BIGINT AS orders,
       sum(f.quantity)::BIGINT AS quantity, sum(f.sales_amount) AS revenue
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY 1, 2
"""

SALES_BY_COUNTRY_YEAR_SQL = "WITH " + GOLD_TABLES_SQL + """
SELECT c.country, year(f.order_date)::INTEGER AS order_year, count(*)::BIGINT AS lines,
       count(DISTINCT f.customer_key)::BIGINT AS customers, sum(f.sales_amount) AS revenue
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = "WITH " + GOLD_TABLES_SQL + """,
rev AS (SELECT product_key, sum(sales_amount) AS revenue FROM fact_sales
        WHERE product_key IS NOT NULL GROUP BY 1 HAVING sum(sales_amount) IS NOT NULL),
ranked AS (SELECT p.category, row_number() OVER (PARTITION BY p.category
                  ORDER BY r.revenue DESC, r.product_key ASC)::INTEGER AS rank,
                  r.product_key, p.product_number, p.product_name, r.revenue
           FROM rev r JOIN dim_products p ON p.product_key = r.product_key)
SELECT * FROM ranked WHERE rank <= 5
"""

CUSTOMER_ORDER_SUMMARY_SQL = "WITH " + GOLD_TABLES_SQL + """,
s AS (SELECT customer_key, count(DISTINCT order_number)::BIGINT AS orders,
             count(*)::BIGINT AS lines, sum(sales_amount) AS revenue,
             min(order_date) AS first_order, max(order_date) AS last_order
      FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT s.customer_key, c.customer_id, s.orders, s.lines, s.revenue, s.first_order, s.last_order
FROM s LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
"""

ORDER_HEADERS_SQL = "WITH " + SILVER_TABLES_SQL + """
SELECT sls_ord_num AS order_number, min(sls_cust_id) AS customer_id,
       count(DISTINCT sls_cust_id)::BIGINT AS customers, min(sls_order_dt) AS order_date,
       max(sls_ship_dt) AS last_ship_date, count(*)::BIGINT AS lines,
       sum(sls_quantity)::BIGINT AS units, sum(sls_sales) AS amount
FROM silver_crm_sales_details GROUP BY sls_ord_num
"""

SHIPPING_LAG_BY_MONTH_SQL = "WITH " + SILVER_TABLES_SQL + """
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*)::BIGINT AS lines,
       avg(date_diff('day', sls_order_dt, sls_ship_dt)) AS avg_lag_days,
       max(date_diff('day', sls_order_dt, sls_ship_dt))::INTEGER AS max_lag_days,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt)::BIGINT AS early_lines
FROM silver_crm_sales_details
WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL
GROUP BY 1
"""

LATE_SHIPMENTS_SQL = "WITH " + SILVER_TABLES_SQL + """
SELECT sls_ord_num AS order_number, sls_prd_key AS product_key, sls_cust_id AS customer_id,
       sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
       date_diff('day', sls_due_dt, sls_ship_dt)::INTEGER AS days_late
FROM silver_crm_sales_details WHERE sls_ship_dt > sls_due_dt
"""

SALES_BY_AGE_BAND_SQL = "WITH " + GOLD_TABLES_SQL + """,
a AS (SELECT f.customer_key, f.sales_amount,
             year(f.order_date) - year(c.birthdate)
             - CASE WHEN month(f.order_date) > month(c.birthdate)
                      OR (month(f.order_date) = month(c.birthdate)
                          AND day(f.order_date) >= day(c.birthdate)) THEN 0 ELSE 1 END AS age
      FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key)
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 25 THEN '<25'
            WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
            WHEN age < 65 THEN '55-64' ELSE '65+' END AS band,
       count(*)::BIGINT AS lines, count(DISTINCT customer_key)::BIGINT AS customers,
       sum(sales_amount) AS revenue
FROM a GROUP BY 1
"""

RFM_SCORES_SQL = "WITH " + GOLD_TABLES_SQL + """,
m AS (SELECT customer_key,
             date_diff('day', max(order_date), DATE '2025-01-01')::INTEGER AS recency_days,
             count(DISTINCT order_number)::BIGINT AS frequency,
             coalesce(sum(sales_amount), 0)::DOUBLE AS monetary
      FROM fact_sales WHERE customer_key IS NOT NULL
      GROUP BY 1 HAVING max(order_date) IS NOT NULL)
SELECT customer_key, recency_days, frequency, monetary,
       ntile(5) OVER (ORDER BY recency_days DESC, customer_key)::INTEGER AS r_score,
       ntile(5) OVER (ORDER BY frequency, customer_key)::INTEGER AS f_score,
       ntile(5) OVER (ORDER BY monetary, customer_key)::INTEGER AS m_score
FROM m
"""

COHORT_RETENTION_SQL = "WITH " + GOLD_TABLES_SQL + """,
a AS (SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS m
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_key, min(m) AS cohort_month FROM a GROUP BY 1),
x AS (SELECT c.cohort_month,
             ((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month))
               ::INTEGER AS month_offset,
             count(*)::BIGINT AS customers
      FROM a JOIN c USING (customer_key) GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM c GROUP BY 1)
SELECT x.cohort_month, x.month_offset, x.customers, s.cohort_size,
       x.customers / s.cohort_size AS retention
FROM x JOIN s USING (cohort_month)
"""

REPEAT_PURCHASE_RATE_SQL = "WITH " + GOLD_TABLES_SQL + """,
y AS (SELECT year(order_date)::INTEGER AS order_year, customer_key,
             count(DISTINCT order_number) AS n
      FROM fact_sales
      WHERE customer_key IS NOT NULL AND order_number IS NOT NULL AND order_date IS NOT NULL
      GROUP BY 1, 2)
SELECT order_year, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_customers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM y GROUP BY 1
"""

PRODUCT_COPURCHASE_PAIRS_SQL = "WITH " + SILVER_TABLES_SQL + """,
b AS (SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p
      FROM silver_crm_sales_details
      WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)
SELECT x.p AS product_a, y.p AS product_b, count(*)::BIGINT AS orders
FROM b x JOIN b y ON x.o = y.o AND x.p < y.p
GROUP BY 1, 2 HAVING count(*) >= 3
"""

CUSTOMER_CUMULATIVE_REVENUE_SQL = "WITH " + GOLD_TABLES_SQL + """,
d AS (SELECT customer_key, order_date, sum(coalesce(sales_amount, 0)) AS day_revenue
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
      GROUP BY 1, 2)
SELECT customer_key, order_date, day_revenue,
       sum(day_revenue) OVER (PARTITION BY customer_key ORDER BY order_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_revenue
FROM d
"""

CATEGORY_YOY_GROWTH_SQL = "WITH " + GOLD_TABLES_SQL + """,
y AS (SELECT p.category, year(f.order_date)::INTEGER AS order_year,
             sum(coalesce(f.sales_amount, 0)) AS revenue
      FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
      WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.category, y.order_year, y.revenue, q.revenue AS prior_revenue,
       CASE WHEN q.revenue IS NOT NULL AND q.revenue <> 0
            THEN y.revenue / q.revenue - 1 END AS growth
FROM y LEFT JOIN y q ON q.category IS NOT DISTINCT FROM y.category
                    AND q.order_year = y.order_year - 1
"""

PRODUCT_MARGIN_SQL = "WITH " + GOLD_TABLES_SQL + """,
s AS (SELECT product_key, sum(coalesce(quantity, 0))::BIGINT AS units,
             sum(coalesce(sales_amount, 0)) AS revenue
      FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1)
SELECT s.product_key, p.product_number, s.units, s.revenue,
       (s.units * p.cost)::DOUBLE AS cost_total,
       s.revenue - (s.units * p.cost)::DOUBLE AS margin,
       CASE WHEN s.revenue <> 0 THEN (s.revenue - (s.units * p.cost)::DOUBLE) / s.revenue END
         AS margin_rate
FROM s LEFT JOIN dim_products p ON p.product_key = s.product_key
"""

FACT_SALES_POINT_IN_TIME_SQL = "WITH " + SILVER_TABLES_SQL + """
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number,
       s.sls_order_dt AS order_date, p.prd_id, p.cat_id, p.prd_cost,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity
FROM silver_crm_sales_details s
LEFT JOIN silver_crm_prd_info p
  ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt < p.prd_end_dt)
"""

DATE_DIMENSION_SQL = "WITH " + SILVER_TABLES_SQL + """,
b AS (SELECT min(sls_order_dt) AS lo, max(sls_order_dt) AS hi FROM silver_crm_sales_details),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
      FROM b WHERE lo IS NOT NULL)
SELECT (year(date) * 10000 + month(date) * 100 + day(date))::INTEGER AS date_key, date,
       year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter,
       month(date)::INTEGER AS month, day(date)::INTEGER AS day_of_month,
       isodow(date)::INTEGER AS iso_weekday, isodow(date) >= 6 AS is_weekend,
       strftime(date, '%B') AS month_name
FROM d
"""

SALES_BY_PRODUCT_LINE_MONTH_SQL = "WITH " + GOLD_TABLES_SQL + """
SELECT date_trunc('month', f.order_date)::DATE AS order_month, p.product_line,
       count(*)::BIGINT AS lines, sum(f.quantity)::BIGINT AS units,
       sum(f.sales_amount) AS revenue
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY 1, 2
"""
