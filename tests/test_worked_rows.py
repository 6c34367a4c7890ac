"""Marts, checks and profiles on a few made-up rows, with results worked out by hand.

The rows hold nulls, a repeated line and a customer id with two dimension rows.
"""

from collections import Counter
from datetime import date

import pytest

from tallyhouse.plans import checks, marts, profiling
from tallyhouse.plans.gold import StarSchema

JAN, MAR, MAR_2 = date(2023, 1, 5), date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture(scope="module")
def star(spark):
    customers = spark.createDataFrame(
        [(1, 10, "Germany", date(1990, 6, 15)), (2, 10, "France", date(1958, 1, 5)),
         (3, 12, None, None)],
        "customer_key long, customer_id long, country string, birthdate date")
    products = spark.createDataFrame(
        [(1, "A", "Bikes", 4), (2, "B", None, None)],
        "product_key long, product_number string, category string, cost int")
    fact = spark.createDataFrame(
        [("O1", 1, 1, JAN, 10.0, 2), ("O1", 1, 1, JAN, 10.0, 2), ("O1", 1, 2, JAN, 10.0, 2),
         ("O2", 2, 1, MAR, 5.0, 1), ("O3", None, None, None, 7.0, None),
         ("O4", 1, 3, MAR_2, None, 1)],
        "order_number string, product_key long, customer_key long, order_date date, "
        "sales_amount double, quantity int")
    return StarSchema(customers, products, fact, 3, 2)


FIRST_JAN, FIRST_MAR = date(2023, 1, 1), date(2024, 3, 1)
MARTS = {
    "monthly_category_sales": [
        (FIRST_JAN, "Bikes", 3, 1, 6, 30.0), (FIRST_MAR, "Bikes", 1, 1, 1, None),
        (FIRST_MAR, None, 1, 1, 1, 5.0), (None, None, 1, 1, None, 7.0)],
    "yearly_country_sales": [
        ("Germany", 2023, 2, 1, 20.0), ("France", 2023, 1, 1, 10.0),
        ("Germany", 2024, 1, 1, 5.0), (None, 2024, 1, 1, None), (None, None, 1, 0, 7.0)],
    "customer_summary": [
        (1, 10, 2, 3, 25.0, JAN, MAR), (2, 10, 1, 1, 10.0, JAN, JAN),
        (3, 12, 1, 1, None, MAR_2, MAR_2)],
    "sales_per_age_band": [("25-34", 3, 1, 25.0), ("65+", 1, 1, 10.0), ("unknown", 2, 1, 7.0)],
    "cohorts": [
        (FIRST_JAN, 0, 2, 2, 1.0), (FIRST_JAN, 14, 1, 2, 0.5), (FIRST_MAR, 0, 1, 1, 1.0)],
    "repeat_rate": [(2023, 2, 0, 0.0), (2024, 2, 0, 0.0)],
    "cumulative_revenue": [
        (1, JAN, 20.0, 20.0), (1, MAR, 5.0, 25.0), (2, JAN, 10.0, 10.0), (3, MAR_2, 0.0, 0.0)],
    "category_growth": [
        ("Bikes", 2023, 30.0, None, None), ("Bikes", 2024, 0.0, 30.0, -1.0),
        (None, 2024, 5.0, None, None)],
    "margins": [(1, "A", 7, 30.0, 28.0, 2.0, 2.0 / 30.0), (2, "B", 1, 5.0, None, None, None)],
}


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", sorted(MARTS))
def test_mart(star, name):
    assert rows(getattr(marts, name)(star)) == Counter(MARTS[name])


def test_rfm_scores_in_two_groups(star):
    assert rows(marts.rfm(star, date(2024, 3, 10), groups=2)) == Counter([
        (1, 9, 2, 25.0, 1, 2, 2), (2, 430, 1, 10.0, 1, 1, 1), (3, 8, 1, 0.0, 2, 1, 1)])


def test_copurchased_pairs_ignore_case_repeats_and_missing_products(spark):
    lines = [("O1", "a "), ("O1", "A"), ("O1", "B"), ("O2", "A"), ("O2", "B"), ("O3", "A"),
             ("O3", None), ("O3", "B"), ("O4", "A"), ("O4", "C"), (None, "C")]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string")
    assert rows(marts.copurchase_pairs(sales)) == Counter([("A", "B", 3)])


def test_customers_that_share_a_key(spark):
    crm = spark.createDataFrame([(1, "K1", "Male"), (2, "k1 ", "n/a"), (3, None, "Female")],
                                "cst_id long, cst_key string, cst_gndr string")
    demographics = spark.createDataFrame([("K1", "Female"), ("K1", "Male"), (None, "Male")],
                                         "cid string, gen string")
    locations = spark.createDataFrame([("K1",), ("K1",), ("K1",), (None,)], "cid string")
    assert rows(checks.customers_multiplied(crm, demographics, locations)) == Counter(
        [(1, 6), (2, 6)])
    assert rows(checks.gender_pairs(crm, demographics)) == Counter(
        [("Male", "Female"), ("Male", "Male"), ("n/a", "Female"), ("n/a", "Male"),
         ("Female", None)])
    assert rows(profiling.conflicting_genders(crm, demographics)) == Counter(
        [(1, "K1", "Male", "Female")])
