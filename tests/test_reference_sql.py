"""Each query against its reference SQL on the small and the odd data sets."""

import pytest

from tallyhouse.plans import bronze, checks, gold, silver
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "bronze_customers": (bronze.bronze_customers, bronze.BRONZE_CUSTOMERS_SQL),
    "bronze_products": (bronze.bronze_products, bronze.BRONZE_PRODUCTS_SQL),
    "bronze_sales": (bronze.bronze_sales, bronze.BRONZE_SALES_SQL),
    "bronze_demographics": (bronze.bronze_demographics, bronze.BRONZE_DEMOGRAPHICS_SQL),
    "bronze_locations": (bronze.bronze_locations, bronze.BRONZE_LOCATIONS_SQL),
    "bronze_categories": (bronze.bronze_categories, bronze.BRONZE_CATEGORIES_SQL),
    "bronze_row_counts": (bronze.bronze_row_counts, bronze.BRONZE_ROW_COUNTS_SQL),
    "load_rejects": (bronze.load_rejects, bronze.LOAD_REJECTS_SQL),
    "silver_customers": (silver.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    "silver_products": (silver.silver_products, silver.SILVER_PRODUCTS_SQL),
    "silver_sales": (silver.silver_sales, silver.SILVER_SALES_SQL),
    "silver_demographics": (silver.silver_demographics, silver.SILVER_DEMOGRAPHICS_SQL),
    "silver_locations": (silver.silver_locations, silver.SILVER_LOCATIONS_SQL),
    "silver_categories": (silver.silver_categories, silver.SILVER_CATEGORIES_SQL),
    "dim_customers": (gold.dim_customers, gold.DIM_CUSTOMERS_SQL),
    "dim_products": (gold.dim_products, gold.DIM_PRODUCTS_SQL),
    "fact_sales": (gold.fact_sales, gold.FACT_SALES_SQL),
    "check_customer_unique": (checks.check_customer_unique, checks.CHECK_CUSTOMER_UNIQUE_SQL),
    "profile_gender_sources": (checks.profile_gender_sources,
                               checks.PROFILE_GENDER_SOURCES_SQL),
    "check_product_unique": (checks.check_product_unique, checks.CHECK_PRODUCT_UNIQUE_SQL),
    "check_customer_fk": (checks.check_customer_fk, checks.CHECK_CUSTOMER_FK_SQL),
    "check_product_fk": (checks.check_product_fk, checks.CHECK_PRODUCT_FK_SQL),
    "quality_report": (checks.quality_report, checks.QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, warehouse, name, dataset):
    query, sql = CASES[name]
    folder = data_dir(dataset)
    assert_same(query(spark, folder), folder, sql)
