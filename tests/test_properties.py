"""Property tests on generated rows (Hypothesis; made-up values with NULLs and repeats)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.money import repair_amount, repair_price
from tallyhouse.operators.history import latest_per_key
from tallyhouse.plans import silver
from tallyhouse.schemas import CUSTOMERS, SALES

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

small_int = st.one_of(st.none(), st.integers(-300, 300))
customer = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.sampled_from(["CU1", "cu1 ", "CU2", None]),
    st.sampled_from([" Ann", "Bo ", None, ""]),
    st.sampled_from(["Lee", "Kim ", None]),
    st.sampled_from(["S", " m", "x", None, ""]),
    st.sampled_from(["F", "m ", "U", None]),
    st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 5))),
)
sale = st.tuples(
    st.sampled_from(["SO1", "SO2", None]), st.sampled_from(["P-1", "p-1 ", None]),
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.integers(20200101, 20201231), st.just(0)),
    st.one_of(st.none(), st.integers(20200101, 20201231)),
    st.one_of(st.none(), st.integers(20200101, 20201231)),
    small_int, small_int, small_int, st.just("f1"))


@SETTINGS
@given(st.lists(customer, min_size=1, max_size=25))
def test_latest_per_key_keeps_the_newest_row_per_id(spark, rows):
    df = spark.createDataFrame(rows, CUSTOMERS.schema)
    order = [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in
        ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]]
    got = latest_per_key(df, ["cst_id"], order).collect()
    ids = [r["cst_id"] for r in got]
    assert len(ids) == len(set(ids)) == len({r[0] for r in rows})
    for r in got:
        dates = [x[6] for x in rows if x[0] == r["cst_id"] and x[6] is not None]
        assert r["cst_create_date"] == (max(dates) if dates else None)
    assert silver.clean_customers(df).count() == len(ids)


def _py_amount(s, q, p):
    e = None if q is None or p is None else q * abs(p)
    return e if (s is None or s <= 0 or (e is not None and s != e)) else s


def _py_price(s, q, p):
    u = None if (q in (None, 0) or s is None) else int(s / q)
    if p is not None and p <= 0:
        return abs(p)
    if p is None or (u is not None and p != u):
        return u
    return p


@SETTINGS
@given(st.lists(sale, min_size=1, max_size=30))
def test_sales_cleansing_keeps_every_line_and_repairs_from_raw_values(spark, rows):
    df = spark.createDataFrame(rows, SALES.schema)
    assert silver.clean_sales(df).count() == len(rows)
    got = df.select(repair_amount("sls_sales", "sls_quantity", "sls_price"),
                    repair_price("sls_sales", "sls_quantity", "sls_price")).collect()
    for r, (_, _, _, _, _, _, s, q, p, _) in zip(got, rows):
        want_s, want_p = _py_amount(s, q, p), _py_price(s, q, p)
        assert r[0] == (None if want_s is None else float(want_s))
        assert r[1] == (None if want_p is None else float(want_p))
