"""Hand-worked golden rows through Silver, Gold and the checks (as_of 2025-01-01).

All rows are made up for the test; they plant the dirt each rule must handle.
"""

import datetime as dt

import pytest

from tallyhouse.plans import checks, gold, silver
from tallyhouse.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from tests.oracle import normalized

D = dt.date

CUSTOMER_ROWS = [
    (1, "CU00000001", " Ann ", "Lee ", "s", "f", D(2020, 1, 1)),
    (1, "CU00000001", " Ann ", "Ray ", " m", "f", D(2021, 1, 1)),
    (2, "CU00000002", "Bo", "Kim", "S", None, D(2020, 2, 1)),
    (2, "CU00000002", "Bo", "Old", "M", "F", None),
    (3, "CU00000003", "Cy", "Orr", "X", "U", D(2020, 3, 1)),
    (4, "CU00000004", "Di", "Fox", None, None, D(2020, 4, 1)),
    (5, "CU00000005", "Ed", "Poe", "M", "M", D(2020, 5, 1)),
    (None, "XX1", None, None, None, None, D(2019, 1, 1)),
    (None, "XX2", None, None, None, None, None),
]
DEMOGRAPHIC_ROWS = [("NASCU00000001", D(1980, 5, 5), "M"), ("CU00000002", D(2999, 1, 1), " f"),
                    ("nascu00000003", D(2025, 1, 1), "Female")]
LOCATION_ROWS = [("CU-00000001", "DE"), ("CU-0000-0002", " usa"), ("CU-00000003", " "),
                 ("CU-00000005 ", " France "), ("CU-00000008", None), ("CU-00000009", "US")]
PRODUCT_ROWS = [
    (10, "AA-BB-P-1", "Frame1", 10, "M", D(2020, 1, 1), D(2019, 1, 1)),
    (11, "AA-BB-P-1", "Frame2", None, "r ", D(2021, 1, 1), D(2021, 6, 1)),
    (12, "AA-CC-P-2", "Bell", 5, "S", D(2020, 6, 1), None),
    (13, "ZZ-ZZ-P-3", "Rack", 7, "T", D(2020, 6, 1), None),
    (14, "AA-BB-P-4", "Pump", 3, None, None, None),
]
CATEGORY_ROWS = [("AA_BB", "Parts", "Frames", "Yes"), ("AA_CC", "Parts", "Bells", "No")]
N = None
SALES_ROWS = [
    ("SO01", "P-1", 1, 20200301, 20200308, 20200313, 100, 2, 50),
    ("SO02", "P-2", 2, 0, 20240229, 20230229, N, 2, 50),
    ("SO03", "P-3", 3, 12345, 2010123, 201012345, 0, 2, 50),
    ("SO04", "P-4", 4, -2010101, 20241301, N, -100, 2, 50),
    ("SO05", "P-9", 5, N, N, N, 90, 2, 50),
    ("SO06", "P-1", 99, N, N, N, 100, 2, -50),
    ("SO07", "P-1", N, N, N, N, 101, 2, N),
    ("SO08", "p-1 ", 1, N, N, N, 100, 2, 0),
    ("SO09", "P-1", 1, N, N, N, 100, 0, 50),
    ("SO10", "P-1", 1, N, N, N, N, 2, N),
    ("SO11", "P-1", 1, N, N, N, -7, 2, N),
    ("SO12", "P-1", 1, N, N, N, 100, N, 50),
    ("SO13", "P-1", 1, N, N, N, 100, 0, N),
    ("SO14", "P-1", 1, N, N, N, 101, 2, 50),
    ("SO15", "P-1", 1, N, N, N, 100, -2, 50),
]

EXPECTED_PRODUCTS = [
    (10, "AA_BB", "P-1", "Frame1", 10, "Mountain", D(2020, 1, 1), D(2021, 1, 1)),
    (11, "AA_BB", "P-1", "Frame2", 0, "Road", D(2021, 1, 1), N),
    (12, "AA_CC", "P-2", "Bell", 5, "OtherSales", D(2020, 6, 1), N),
    (13, "ZZ_ZZ", "P-3", "Rack", 7, "Touring", D(2020, 6, 1), N),
    (14, "AA_BB", "P-4", "Pump", 3, "N/A", N, N),
]
EXPECTED_DEMOGRAPHICS = [("CU00000001", D(1980, 5, 5), "Male", D(2025, 1, 1)),
                         ("CU00000002", N, "Female", D(2025, 1, 1)),
                         ("cu00000003", D(2025, 1, 1), "N/A", D(2025, 1, 1))]
EXPECTED_LOCATIONS = [("CU00000001", "Germany"), ("CU00000002", "United States"),
                      ("CU00000003", "N/A"), ("CU00000005 ", "France"),
                      ("CU00000008", "N/A"), ("CU00000009", "United States")]
EXPECTED_DIM_CUSTOMERS = [
    (1, N, "XX1", N, N, N, "N/A", "N/A", N, D(2019, 1, 1)),
    (2, 1, "CU00000001", "Ann", "Ray", "Germany", "Married", "Female", D(1980, 5, 5),
     D(2021, 1, 1)),
    (3, 2, "CU00000002", "Bo", "Kim", "United States", "Single", "Female", N, D(2020, 2, 1)),
    (4, 3, "CU00000003", "Cy", "Orr", "N/A", "N/A", "N/A", D(2025, 1, 1), D(2020, 3, 1)),
    (5, 4, "CU00000004", "Di", "Fox", N, "N/A", "N/A", N, D(2020, 4, 1)),
    (6, 5, "CU00000005", "Ed", "Poe", "France", "Married", "Male", N, D(2020, 5, 1)),
]
EXPECTED_DIM_PRODUCTS = [
    (1, 14, "P-4", "Pump", "AA_BB", "Parts", "Frames", "Yes", 3, "N/A", N),
    (2, 12, "P-2", "Bell", "AA_CC", "Parts", "Bells", "No", 5, "OtherSales", D(2020, 6, 1)),
    (3, 13, "P-3", "Rack", "ZZ_ZZ", N, N, N, 7, "Touring", D(2020, 6, 1)),
    (4, 11, "P-1", "Frame2", "AA_BB", "Parts", "Frames", "Yes", 0, "Road", D(2021, 1, 1)),
]
EXPECTED_FACT = [
    ("SO01", 4, 2, D(2020, 3, 1), D(2020, 3, 8), D(2020, 3, 13), 100.0, 2, 50.0),
    ("SO02", 2, 3, N, D(2024, 2, 29), N, 100.0, 2, 50.0),
    ("SO03", 3, 4, N, N, N, 100.0, 2, 0.0),
    ("SO04", 1, 5, N, N, N, 100.0, 2, -50.0),
    ("SO05", N, 6, N, N, N, 100.0, 2, 45.0),
    ("SO06", 4, N, N, N, N, 100.0, 2, 50.0),
    ("SO07", 4, N, N, N, N, 101.0, 2, 50.0),
    ("SO08", 4, 2, N, N, N, 0.0, 2, 0.0),
    ("SO09", 4, 2, N, N, N, 0.0, 0, 50.0),
    ("SO10", 4, 2, N, N, N, N, 2, N),
    ("SO11", 4, 2, N, N, N, N, 2, -3.0),
    ("SO12", 4, 2, N, N, N, 100.0, N, 50.0),
    ("SO13", 4, 2, N, N, N, 100.0, 0, N),
    ("SO14", 4, 2, N, N, N, 100.0, 2, 50.0),
    ("SO15", 4, 2, N, N, N, -100.0, -2, -50.0),
]


def frames(spark, fan_out=False):
    locations = LOCATION_ROWS + ([("CU-00000002", "DE")] if fan_out else [])
    products = PRODUCT_ROWS + ([(15, "AA-CC-P-3", "Rack2", 8, "T", D(2022, 1, 1), N)]
                               if fan_out else [])
    bronze = {
        CUSTOMERS.name: spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS.schema),
        DEMOGRAPHICS.name: spark.createDataFrame(DEMOGRAPHIC_ROWS, DEMOGRAPHICS.schema),
        LOCATIONS.name: spark.createDataFrame(locations, LOCATIONS.schema),
        PRODUCTS.name: spark.createDataFrame(products, PRODUCTS.schema),
        CATEGORIES.name: spark.createDataFrame(CATEGORY_ROWS, CATEGORIES.schema),
        SALES.name: spark.createDataFrame([r + ("f1",) for r in SALES_ROWS], SALES.schema),
    }
    s = silver.silver_frames(bronze, D(2025, 1, 1))
    return s, gold.build_star(s)


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_golden_silver_and_gold(spark):
    s, star = frames(spark)
    assert rows(s[PRODUCTS.name]) == normalized(EXPECTED_PRODUCTS)
    assert rows(s[DEMOGRAPHICS.name]) == normalized(EXPECTED_DEMOGRAPHICS)
    assert rows(s[LOCATIONS.name]) == normalized(EXPECTED_LOCATIONS)
    assert rows(star.dim_customers) == normalized(EXPECTED_DIM_CUSTOMERS)
    assert rows(star.dim_products) == normalized(EXPECTED_DIM_PRODUCTS)
    assert rows(star.fact_sales) == normalized(EXPECTED_FACT)


def test_golden_checks(spark):
    s, star = frames(spark)
    results = checks.run_checks(s, star)
    assert results["check_customer_unique"].count() == 0
    assert results["check_product_unique"].count() == 0
    assert rows(results["profile_gender_sources"]) == normalized(
        [("Female", "Male"), ("N/A", "Female"), ("N/A", "N/A"), ("N/A", None), ("Male", None)])
    assert sorted(r[0] for r in results["check_customer_fk"].collect()) == ["SO06", "SO07"]
    assert [r[0] for r in results["check_product_fk"].collect()] == ["SO05"]


@pytest.mark.parametrize("broadcast_rows", [None, "0"])
def test_golden_fan_out(spark, broadcast_rows):
    if broadcast_rows is not None:
        spark.conf.set("tallyhouse.broadcast.maxRows", broadcast_rows)
    try:
        s, star = frames(spark, fan_out=True)
        results = checks.run_checks(s, star)
        assert rows(results["check_customer_unique"]) == normalized([(2, 2)])
        assert rows(results["check_product_unique"]) == normalized([("P-3", 2)])
        assert star.fact_sales.count() == 17
    finally:
        spark.conf.unset("tallyhouse.broadcast.maxRows")
