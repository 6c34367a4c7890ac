"""Replacing single tables: the stored rows are returned, published and replaced."""

import pytest

from tallyhouse import tables
from tallyhouse.plans import bronze, gold, silver
from tallyhouse.schemas import FEEDS_BY_NAME, GOLD_SCHEMAS, SILVER_SCHEMAS
from tallyhouse.sources.storage import Warehouse
from tests.conftest import data_dir
from tests.oracle import assert_same, normalized

CASES = {
    "bronze.crm_cust_info": (tables.replace_bronze_customers, bronze.BRONZE_CUSTOMERS_SQL),
    "bronze.crm_prd_info": (tables.replace_bronze_products, bronze.BRONZE_PRODUCTS_SQL),
    "bronze.crm_sales_details": (tables.replace_bronze_sales, bronze.BRONZE_SALES_SQL),
    "bronze.erp_cust_az12": (tables.replace_bronze_demographics, bronze.BRONZE_DEMOGRAPHICS_SQL),
    "bronze.erp_loc_a101": (tables.replace_bronze_locations, bronze.BRONZE_LOCATIONS_SQL),
    "bronze.erp_px_cat_g1v2": (tables.replace_bronze_categories, bronze.BRONZE_CATEGORIES_SQL),
    "bronze.load_rejects": (tables.replace_load_rejects, bronze.LOAD_REJECTS_SQL),
    "silver.crm_cust_info": (tables.replace_silver_customers, silver.SILVER_CUSTOMERS_SQL),
    "silver.crm_prd_info": (tables.replace_silver_products, silver.SILVER_PRODUCTS_SQL),
    "silver.crm_sales_details": (tables.replace_silver_sales, silver.SILVER_SALES_SQL),
    "silver.erp_cust_az12": (tables.replace_silver_demographics, silver.SILVER_DEMOGRAPHICS_SQL),
    "silver.erp_loc_a101": (tables.replace_silver_locations, silver.SILVER_LOCATIONS_SQL),
    "silver.erp_px_cat_g1v2": (tables.replace_silver_categories, silver.SILVER_CATEGORIES_SQL),
    "gold.dim_customers": (tables.replace_dim_customers, gold.DIM_CUSTOMERS_SQL),
    "gold.dim_products": (tables.replace_dim_products, gold.DIM_PRODUCTS_SQL),
    "gold.fact_sales": (tables.replace_fact_sales, gold.FACT_SALES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stores_and_publishes_the_table(spark, warehouse, name):
    replace, sql = CASES[name]
    layer, table = name.split(".")
    stored = replace(spark, data_dir("odd"))
    assert_same(stored, data_dir("odd"), sql)
    published = Warehouse(spark).table(f"tables/{name}", table)
    assert normalized(published.collect()) == normalized(stored.collect())
    schemas = {"silver": SILVER_SCHEMAS, "gold": GOLD_SCHEMAS,
               "bronze": {n: f.schema for n, f in FEEDS_BY_NAME.items()}}[layer]
    if table in schemas:
        assert stored.schema == schemas[table]


def test_a_second_load_replaces_the_first_and_keeps_rejects(spark, warehouse):
    tables.replace_bronze_customers(spark, data_dir("sf0.001"))
    tables.replace_bronze_customers(spark, data_dir("odd"))
    wh = Warehouse(spark)
    assert_same(wh.table("tables/bronze.crm_cust_info", "crm_cust_info"), data_dir("odd"),
                bronze.BRONZE_CUSTOMERS_SQL)
    rejects = wh.table("tables/bronze.crm_cust_info", "load_rejects")
    want = bronze.load_rejects(spark, data_dir("odd")).filter("feed = 'crm_cust_info'")
    assert normalized(rejects.collect()) == normalized(want.collect())


def test_loading_sales_does_not_sort_them(spark, warehouse, monkeypatch):
    """A write split by folder sorts all rows of a task first."""
    split, write = [], Warehouse.write

    def noted(self, df, layer, table, snapshot, partition_by=()):
        split.append(partition_by)
        return write(self, df, layer, table, snapshot, partition_by)

    monkeypatch.setattr(Warehouse, "write", noted)
    tables.replace_bronze_sales(spark, data_dir("sf0.001"))
    assert split and not any(split)
