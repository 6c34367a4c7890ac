"""Closer looks at deliveries: keys, extract files, validity overlaps, unknown ids, prices.

The profiles say how often something is wrong; these say where it starts and ends.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.functions.text import natural_key
from tallyhouse.operators.aggregates import spread_groups
from tallyhouse.operators.discovery import candidate_keys
from tallyhouse.operators.keys import surrogate_key
from tallyhouse.plans.bronze import bronze_frames
from tallyhouse.plans.gold import GOLD_TABLES_SQL, build_dim_customers
from tallyhouse.plans.silver import SILVER_TABLES_SQL, silver_from_feeds, silver_products
from tallyhouse.schemas import (
    CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES, SALES_BUSINESS_COLUMNS)
from tallyhouse.session import checkpoint_dir
from tallyhouse.sources.feeds import read_feed

#: A new price period must save this many times the product's median price.
PERIOD_COST = 10


def feed_candidate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """(feed, key_columns): all smallest column sets that identify a row of each feed.

    Rows repeated exactly count once, and nulls are equal. The extract file is no
    part of a sales line.
    """
    keys = []
    for name, rows in bronze_frames(spark, source_dir).items():
        rows = rows.select(*SALES_BUSINESS_COLUMNS) if name == SALES.name else rows
        keys += [(name, columns) for columns in candidate_keys(rows)]
    return spark.createDataFrame(keys, "feed string, key_columns array<string>")


def audit_files(sales: DataFrame) -> DataFrame:
    """(src_file, lines, copies) of each extract file, missing ones included.

    ``copies`` is the smallest number of times that a distinct line occurs in the
    file: 2 or more mean that all of it was delivered repeatedly. Each source should
    have a file for every day between its first and its last; those it lacks have 0 in
    both columns. Files with other names are listed but imply no missing ones.
    """
    checkpoint_dir(sales.sparkSession)
    files = (sales.groupBy(*SALES.columns).count().groupBy("src_file").agg(
        F.sum("count").alias("lines"), F.min("count").alias("copies"))).checkpoint()
    pattern = r"\Asales_details_([0-9]{8})_([0-9]{2})\.csv\z"
    named = files.select(
        F.try_to_date(F.regexp_extract("src_file", pattern, 1), "yyyyMMdd").alias("day"),
        F.regexp_extract("src_file", pattern, 2).alias("source")).filter("day IS NOT NULL")
    due = (named.groupBy("source").agg(F.explode(F.sequence(F.min("day"), F.max("day")))
                                       .alias("day"))
           .select(F.concat(F.lit("sales_details_"), F.date_format("day", "yyyyMMdd"), F.lit("_"),
                            "source", F.lit(".csv")).alias("src_file")))
    none = F.lit(0).cast("bigint")
    missing = due.join(files, "src_file", "left_anti").select(
        "src_file", none.alias("lines"), none.alias("copies"))
    return files.unionByName(missing)


def extract_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and copies of every sales extract file, over-wide lines included."""
    return audit_files(read_feed(spark, source_dir, SALES))


def valid_version_counts(products: DataFrame) -> DataFrame:
    """How many versions of each product number are valid, by longest periods of one number.

    Every version adds one where it starts and takes one away where it ends. Changes
    of the same day are added up first, so each remaining one opens or closes a period.
    """
    number = natural_key("prd_key").alias("product_number")
    valid = products.filter("prd_key IS NOT NULL AND prd_start_dt IS NOT NULL"
                            " AND (prd_end_dt IS NULL OR prd_end_dt > prd_start_dt)")
    changes = valid.select(number, F.inline(F.array(
        F.struct(F.col("prd_start_dt").alias("valid_from"), F.lit(1).alias("change")),
        F.struct(F.col("prd_end_dt").alias("valid_from"), F.lit(-1).alias("change")))))
    by_day = (changes.filter("valid_from IS NOT NULL").groupBy("product_number", "valid_from")
              .agg(F.sum("change").alias("change")).filter("change != 0"))
    w = Window.partitionBy("product_number").orderBy("valid_from")
    return by_day.select(
        "product_number", "valid_from", F.lead("valid_from").over(w).alias("valid_to"),
        F.sum("change").over(w).alias("versions")).filter("versions > 0")


def product_version_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """(product_number, valid_from, valid_to, versions) of all clean product versions."""
    return valid_version_counts(silver_products(spark, source_dir))


def unknown_id_ranges(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """(first_id, last_id, lines): unbroken ranges of ids that only ``sales`` knows.

    The unknown ids are numbered in order; along an unbroken range, id and number
    grow together, so their difference names the range.
    """
    used = (sales.filter("sls_cust_id IS NOT NULL").groupBy(F.col("sls_cust_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("lines")))
    unknown = used.join(customers.select(F.col("customer_id").alias("id")), "id", "left_anti")
    placed, _ = surrogate_key(unknown, "place", [F.col("id")])
    gap = F.col("id").cast("decimal(20,0)") - F.col("place")
    return placed.groupBy(gap.alias("gap")).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.sum("lines").alias("lines")).drop("gap")


def unknown_customer_id_ranges(spark: SparkSession, source_dir: str,
                               as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Ranges of customer ids in the clean sales lines that the dimension lacks."""
    silver = silver_from_feeds(spark, source_dir, as_of)
    customers, _ = build_dim_customers(*(silver[f.name] for f in (
        CUSTOMERS, DEMOGRAPHICS, LOCATIONS)))
    return unknown_id_ranges(silver[SALES.name], customers)


def unbroken_days(row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Whether each day begins a new run: days in a row that know only one same price are a run.

    ``row`` and ``column`` number the day and the price of each entry from 0, without gaps.
    """
    lowest, highest = np.full(row.max() + 1, column.max()), np.zeros(row.max() + 1, int)
    np.minimum.at(lowest, row, column)
    np.maximum.at(highest, row, column)
    single = lowest == highest
    same = single[1:] & single[:-1] & (lowest[1:] == lowest[:-1])
    return np.concatenate([[True], ~same])


def split_prices(days: np.ndarray, prices: np.ndarray, lines: np.ndarray,
                 period_cost: float = PERIOD_COST) -> list[tuple]:
    """Price periods of one product as (first day, price, lines, deviation).

    ``lines[i]`` lines of ``days[i]`` have ``prices[i]``. A period's price is the lower
    median of its lines' prices, its deviation the sum of their distances from it. The
    split has the least total deviation plus ``period_cost`` median prices for each
    period; ties go to fewer periods, then to the earliest second one, and so on.

    The best split never parts a run of days with one same price: if it did, moving the
    boundary to one end of the run would cost no more. So the work grows with the runs.
    """
    day, row = np.unique(days, return_inverse=True)
    price, column = np.unique(prices, return_inverse=True)
    begins = unbroken_days(row, column)
    day, row = day[begins], (begins.cumsum() - 1)[row]
    counts = np.zeros((len(day), len(price)))
    np.add.at(counts, (row, column), lines)
    # Lines, and their sum of prices, up to each day and up to each price.
    below, value = (np.pad(x, ((1, 0), (0, 0))).cumsum(axis=0).cumsum(axis=1)
                    for x in (counts, counts * price))

    def medians(first: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower median price and deviation of the days from ``first`` to each later one."""
        held = below[first + 1:] - below[first]
        total = held[:, -1]
        middle = (held >= ((total + 1) // 2)[:, None]).argmax(axis=1)
        days = np.arange(len(total))
        under = value[first + 1 + days, middle] - value[first, middle]
        over = value[first + 1:, -1] - value[first, -1] - under
        median = price[middle]
        return median, over - under + median * (2 * held[days, middle] - total)

    cost = period_cost * medians(0)[0][-1]
    slack = 1e-9 * abs(cost) + 1e-12 * abs(value[-1, -1])  # what rounding may add
    # From the last day back: the best split of the days from each one on.
    total, periods = np.zeros(len(day) + 1), np.zeros(len(day) + 1, int)
    choice: list[tuple] = [()] * len(day)
    for first in reversed(range(len(day))):
        median, deviation = medians(first)
        every = deviation + cost + total[first + 1:]
        near = np.flatnonzero(every <= every.min() + slack)
        last = near[np.argmin(periods[first + 1:][near])]
        end = first + 1 + last
        total[first], periods[first] = every[last], periods[end] + 1
        choice[first] = (end, median[last])
    found, at = [], 0
    while at < len(day):
        end, median = choice[at]
        held = counts[at:end].sum(axis=0)
        found.append((day[at], median, int(held.sum()), float(np.abs(price - median) @ held)))
        at = end
    return found


def price_periods(sales: DataFrame) -> DataFrame:
    """Each product's price periods from its clean sales lines.

    Lines are counted by product, day and price first, so a product's share of the
    work grows with its days and prices, not with its lines.
    """
    counts = (sales.select(natural_key("sls_prd_key").alias("product_number"), "sls_order_dt",
                           "sls_price").dropna()
              .groupBy("product_number", "sls_order_dt", "sls_price")
              .agg(F.count(F.lit(1)).alias("lines")))

    def split(frame: pd.DataFrame) -> pd.DataFrame:
        found = split_prices(frame["sls_order_dt"].to_numpy("datetime64[D]"),
                             frame["sls_price"].to_numpy(), frame["lines"].to_numpy())
        periods = pd.DataFrame(found, columns=["valid_from", "price", "lines", "deviation"])
        periods["valid_from"] = [d.item() for d in periods["valid_from"].to_numpy("datetime64[D]")]
        periods["valid_to"] = periods["valid_from"].shift(-1)
        periods["valid_to"] = periods["valid_to"].astype(object).where(
            periods["valid_to"].notna(), None)
        periods["product_number"] = frame["product_number"].iloc[0]
        return periods

    return spread_groups(counts, "product_number").groupBy("product_number").applyInPandas(
        split, "product_number string, valid_from date, valid_to date, price double,"
        " lines bigint, deviation double")


# Reference SQL (DuckDB dialect) over the raw feeds.

EXTRACT_FILE_AUDIT_SQL = r"""
WITH files AS (
  SELECT src_file, sum(n)::BIGINT AS lines, min(n)::BIGINT AS copies
  FROM (SELECT src_file, count(*) AS n FROM crm_sales_details GROUP BY src_file, """ + ", ".join(
    SALES_BUSINESS_COLUMNS) + r""") GROUP BY src_file),
named AS (
  SELECT try_strptime(src_file[15:22], '%Y%m%d')::DATE AS day, src_file[24:25] AS source
  FROM files WHERE regexp_full_match(src_file, 'sales_details_[0-9]{8}_[0-9]{2}\.csv')),
due AS (
  SELECT 'sales_details_' || strftime(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)),
         '%Y%m%d') || '_' || source || '.csv' AS src_file
  FROM named WHERE day IS NOT NULL GROUP BY source)
SELECT * FROM files
UNION ALL SELECT src_file, 0, 0 FROM due WHERE src_file NOT IN (SELECT src_file FROM files)
"""

PRODUCT_VERSION_OVERLAPS_SQL = "WITH " + SILVER_TABLES_SQL + """,
versions AS (
  SELECT upper(rtrim(prd_key, ' ')) AS product_number, prd_start_dt AS s, prd_end_dt AS e
  FROM silver_crm_prd_info
  WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL AND (e IS NULL OR e > s)),
bounds AS (SELECT product_number, s AS b FROM versions
           UNION SELECT product_number, e FROM versions WHERE e IS NOT NULL),
counted AS (
  SELECT b.product_number, b.b, count(v.s) AS n
  FROM bounds b LEFT JOIN versions v
    ON v.product_number = b.product_number AND v.s <= b.b AND (v.e IS NULL OR b.b < v.e)
  GROUP BY ALL),
turns AS (
  SELECT * FROM counted
  QUALIFY n IS DISTINCT FROM lag(n) OVER (PARTITION BY product_number ORDER BY b))
SELECT product_number, b AS valid_from,
       lead(b) OVER (PARTITION BY product_number ORDER BY b) AS valid_to, n AS versions
FROM turns QUALIFY n > 0
"""

UNKNOWN_CUSTOMER_ID_RANGES_SQL = "WITH " + GOLD_TABLES_SQL + """,
unknown AS (
  SELECT sls_cust_id AS id, count(*) AS lines FROM silver_crm_sales_details
  WHERE sls_cust_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
  GROUP BY 1)
SELECT min(id) AS first_id, max(id) AS last_id, sum(lines)::BIGINT AS lines
FROM (SELECT *, id - row_number() OVER (ORDER BY id) AS gap FROM unknown) GROUP BY gap
"""
