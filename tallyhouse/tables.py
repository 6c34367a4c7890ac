"""Replace single warehouse tables: compute, store, publish, return the stored rows.

Each function rebuilds one table from the raw feeds and publishes it under its
own name, ``tables/<layer>.<table>``, so one table can be reloaded without
touching the others. :mod:`tallyhouse.jobs` publishes whole layers at once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.jobs import QUARANTINE_TABLE, load_feed
from tallyhouse.operators.projections import conform_schema
from tallyhouse.plans import bronze, gold, silver
from tallyhouse.schemas import (
    CATEGORIES, CUSTOMERS, DEMOGRAPHICS, GOLD_SCHEMAS, LOCATIONS, PRODUCTS, SALES,
    SILVER_SCHEMAS, Feed)
from tallyhouse.sources.storage import Warehouse, new_snapshot_id


def replace_tables(spark: SparkSession, layer: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Store ``tables`` and publish them in one commit named for the last; returns that one."""
    wh, snapshot = Warehouse(spark), new_snapshot_id()
    paths = {name: wh.write(rows, layer, name, snapshot) for name, rows in tables.items()}
    name = list(tables)[-1]
    wh.commit(f"tables/{layer}.{name}", snapshot, paths)
    return spark.read.parquet(paths[name])


def _replace_bronze(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    """Store a feed's accepted rows and, in the quarantine beside them, its over-wide values."""
    wh, snapshot = Warehouse(spark), new_snapshot_id()
    accepted, _, violations = load_feed(spark, source_dir, feed, wh, snapshot)
    quarantine = wh.write(violations, "bronze", f"{feed.name}_{QUARANTINE_TABLE}", snapshot)
    wh.commit(f"tables/bronze.{feed.name}", snapshot,
              {feed.name: accepted, QUARANTINE_TABLE: quarantine})
    return spark.read.schema(feed.schema).parquet(accepted)


def _replace_silver(spark: SparkSession, feed: Feed, rows: DataFrame) -> DataFrame:
    return replace_tables(spark, "silver", {feed.name: conform_schema(rows, SILVER_SCHEMAS[feed.name])})


def replace_bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the CRM customer versions."""
    return _replace_bronze(spark, source_dir, CUSTOMERS)


def replace_bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the CRM product versions."""
    return _replace_bronze(spark, source_dir, PRODUCTS)


def replace_bronze_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the CRM sales lines."""
    return _replace_bronze(spark, source_dir, SALES)


def replace_bronze_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the ERP birth dates and genders."""
    return _replace_bronze(spark, source_dir, DEMOGRAPHICS)


def replace_bronze_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the ERP customer countries."""
    return _replace_bronze(spark, source_dir, LOCATIONS)


def replace_bronze_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the ERP product categories."""
    return _replace_bronze(spark, source_dir, CATEGORIES)


def replace_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the quarantine of over-wide values of all feeds."""
    return replace_tables(spark, "bronze", {QUARANTINE_TABLE: bronze.load_rejects(spark, source_dir)})


def replace_silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the clean customers."""
    return _replace_silver(spark, CUSTOMERS, silver.silver_customers(spark, source_dir))


def replace_silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the clean product versions."""
    return _replace_silver(spark, PRODUCTS, silver.silver_products(spark, source_dir))


def replace_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the clean sales lines."""
    return _replace_silver(spark, SALES, silver.silver_sales(spark, source_dir))


def replace_silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the clean birth dates and genders."""
    return _replace_silver(spark, DEMOGRAPHICS, silver.silver_demographics(spark, source_dir))


def replace_silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the clean customer countries."""
    return _replace_silver(spark, LOCATIONS, silver.silver_locations(spark, source_dir))


def replace_silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the product categories."""
    return _replace_silver(spark, CATEGORIES, silver.silver_categories(spark, source_dir))


def replace_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the customer dimension."""
    rows = gold.dim_customers(spark, source_dir)
    return replace_tables(spark, "gold",
                    {"dim_customers": conform_schema(rows, GOLD_SCHEMAS["dim_customers"])})


def replace_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the product dimension."""
    rows = gold.dim_products(spark, source_dir)
    return replace_tables(spark, "gold",
                    {"dim_products": conform_schema(rows, GOLD_SCHEMAS["dim_products"])})


def store_star(spark: SparkSession, star: gold.StarSchema) -> DataFrame:
    """Publish the sales fact with the two dimensions that its keys refer to."""
    tables = {"dim_customers": star.dim_customers, "dim_products": star.dim_products,
              "fact_sales": star.fact_sales}
    return replace_tables(spark, "gold", {name: conform_schema(rows, GOLD_SCHEMAS[name])
                                          for name, rows in tables.items()})


def stored_star(spark: SparkSession) -> gold.StarSchema:
    """The star that :func:`store_star` published last."""
    customers, products, fact = (Warehouse(spark).table("tables/gold.fact_sales", name)
                                 for name in ("dim_customers", "dim_products", "fact_sales"))
    return gold.StarSchema(customers, products, fact, customers.count(), products.count())


def replace_fact_sales(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
                       ) -> DataFrame:
    """Rebuild the sales fact, published with the two dimensions that its keys refer to."""
    return store_star(spark, gold.star_from_feeds(spark, source_dir, as_of))
