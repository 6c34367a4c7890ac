"""Refresh by changes, key moves, and what deliveries hold, against brute-force versions."""

import datetime as dt
import itertools
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tallyhouse import refresh
from tallyhouse.operators import discovery
from tallyhouse.operators.discovery import best_pairing, candidate_keys, moved_columns
from tallyhouse.operators.spelling import near_texts
from tallyhouse.plans import gold, inspection, spelling
from tallyhouse.plans.bronze import bronze_frames
from tallyhouse.plans.silver import silver_frames
from tallyhouse.schemas import CUSTOMERS, PRODUCTS, SALES
from tallyhouse.session import checkpoint_dir
from tallyhouse.sources.storage import Warehouse, new_snapshot_id
from tallyhouse.tables import stored_star
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("query, sql", [
    (inspection.extract_file_audit, inspection.EXTRACT_FILE_AUDIT_SQL),
    (inspection.product_version_overlaps, inspection.PRODUCT_VERSION_OVERLAPS_SQL),
    (inspection.unknown_customer_id_ranges, inspection.UNKNOWN_CUSTOMER_ID_RANGES_SQL)])
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_inspection_matches_reference_sql(spark, query, sql, dataset):
    folder = data_dir(dataset)
    assert_same(query(spark, folder), folder, sql)


def deliveries(spark):
    """Two deliveries that each lack lines, customers and products of the other."""
    feeds = bronze_frames(spark, data_dir("sf0.001"))
    before, after = dict(feeds), dict(feeds)
    before[SALES.name] = feeds[SALES.name].filter("src_file < 'sales_details_20241001'")
    after[SALES.name] = feeds[SALES.name].filter("src_file >= 'sales_details_20210301'")
    before[CUSTOMERS.name] = feeds[CUSTOMERS.name].filter("coalesce(cst_id, 1) % 7 != 0")
    after[CUSTOMERS.name] = feeds[CUSTOMERS.name].filter("coalesce(cst_id, 1) % 11 != 0")
    before[PRODUCTS.name] = feeds[PRODUCTS.name].filter("prd_id % 5 != 0")
    return before, after


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_updated_fact_equals_a_rebuilt_one(spark, warehouse):
    before, after = deliveries(spark)
    refresh.store_fact(spark, before)
    changes = rows(refresh.update_fact(spark, before, after))
    assert any(c[-1] < 0 for c in changes) and any(c[-1] > 0 for c in changes)
    rebuilt = gold.build_star(silver_frames(after))
    stored = stored_star(spark)
    assert rows(stored.fact_sales) == rows(rebuilt.fact_sales)
    assert rows(stored.dim_customers) == rows(rebuilt.dim_customers)
    # The stored fact is now that of the second delivery: going back flips every sign.
    back = rows(refresh.update_fact(spark, after, before))
    assert back == Counter({(*row[:-1], -row[-1]): n for row, n in changes.items()})
    assert refresh.update_fact(spark, before, before).count() == 0


def test_failed_update_leaves_the_fact(spark, warehouse, monkeypatch):
    before, after = deliveries(spark)
    refresh.store_fact(spark, before)
    held = rows(stored_star(spark).fact_sales)

    def fail(*_):
        raise OSError("made up for this test")

    monkeypatch.setattr(Warehouse, "commit", fail)
    with pytest.raises(OSError):
        refresh.update_fact(spark, before, after)
    assert rows(stored_star(spark).fact_sales) == held


def test_key_moves_pair_each_customers_keys(spark):
    def dimension(ids):
        return spark.createDataFrame(list(enumerate(ids, 1)), "customer_key long, customer_id long")

    moves = refresh.customer_key_moves(dimension([None, 3, 3, 5, 9]), dimension([3, 4, 5, 5, 9]))
    assert sorted(map(tuple, moves.collect()), key=str) == sorted([
        (None, 1, None), (3, 2, 1), (3, 3, None), (4, None, 2), (5, 4, 3), (5, None, 4), (9, 5, 5)],
        key=str)


def smallest_keys(table, columns):
    distinct, found = set(table), []
    for size in range(1, len(columns) + 1):
        for places in itertools.combinations(range(len(columns)), size):
            if not any(set(f) <= set(places) for f in found) and len(
                    {tuple(r[p] for p in places) for r in distinct}) == len(distinct):
                found.append(places)
    return sorted([columns[p] for p in f] for f in found)


@pytest.mark.parametrize("seed", range(4))
def test_candidate_keys_equal_trying_all_sets(spark, seed):
    rng = random.Random(seed)
    table = [tuple(rng.choice([None, "a", "A", "b", "c "][:rng.randint(2, 5)]) for _ in range(5))
             for _ in range(rng.choice([1, 12, 60]))]
    columns = list("vwxyz")
    frame = spark.createDataFrame(table + table[:3], ", ".join(f"{c} string" for c in columns))
    assert sorted(candidate_keys(frame)) == smallest_keys(table, columns)


def test_candidate_keys_with_few_groups_compared_at_once(spark, monkeypatch):
    """Sets stay in question until all groups whose rows differ have been compared."""
    monkeypatch.setattr(discovery, "GROUPS_COMPARED", 1)
    rows = [(n, n % 7, n // 7, None if n % 3 else n) for n in range(60)] + [(59, 3, 9, 1)]
    frame = spark.createDataFrame(rows, "a int, b int, c int, d int")
    assert sorted(candidate_keys(frame)) == smallest_keys(rows, ["a", "b", "c", "d"])


def test_candidate_keys_store_no_copy_of_the_rows(spark):
    stored = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(stored.rglob("*"))
    assert candidate_keys(spark.range(50).selectExpr("id", "id % 5 AS rest")) == [["id"]]
    assert set(stored.rglob("*")) <= before


def test_candidate_keys_of_an_empty_table(spark):
    assert candidate_keys(spark.createDataFrame([], "a int, b int")) == [["a"], ["b"]]


def test_columns_that_changed_places(spark):
    def feed(pairs):
        return {"f": spark.createDataFrame(pairs, "a string, b string, c string")}

    before = feed([("x1", "y1", None), ("x2", "y2", None), ("x3", "y3", None)])
    after = feed([("y1", "x1", None), ("y9", "x2", None)])
    assert moved_columns(before, after, {"f": ["a", "b", "c"]}) == [
        ("f", "a", "b"), ("f", "b", "a"), ("f", "c", "c")]


def test_best_pairing_equals_trying_all():
    rng = np.random.default_rng(2)
    for size in (1, 2, 4, 5):
        for _ in range(20):
            table = rng.integers(0, 3, (size, size)) / 2
            want = min(itertools.permutations(range(size)), key=lambda p: (
                -sum(table[a, b] for a, b in enumerate(p)), sum(a != b for a, b in enumerate(p)), p))
            assert best_pairing(table.tolist()) == list(want)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("allowed", [1, 2])
def test_near_texts_equal_comparing_all_pairs(spark, allowed):
    rng = random.Random(allowed)
    texts = {"".join(rng.choice("abé") for _ in range(rng.randint(0, 7))) for _ in range(150)}
    frame = spark.createDataFrame([(t,) for t in sorted(texts)], "text string")
    want = {(a, b, edits(a, b)) for a in texts for b in texts if edits(a, b) <= allowed}
    assert set(map(tuple, near_texts(frame, frame, allowed).collect())) == want


def test_country_suggestions(spark):
    counts = {"Germany": 60, "France": 60, "Frence": 80, "germny": 1, "Fronce": 1, "Chad": 1,
              "N/A": 500}
    table = spark.createDataFrame([(c,) for c, n in counts.items() for _ in range(n)],
                                  "cntry string")
    got = {r[0]: tuple(r[1:]) for r in spelling.country_suggestions(table).collect()}
    assert got == {"germny": (1, "Germany", 1), "Fronce": (1, "Frence", 1), "Chad": (1, None, None)}


def test_persons_are_linked_through_others(spark):
    born = dt.date(1980, 1, 1)
    people = [(1, born, "Anna", "Berg"), (5, born, "ANNA", "Bergmm"), (3, born, "Anna", "Bergmman"),
              (2, dt.date(1981, 1, 1), "Anna", "Berg"), (4, None, "Anna", "Berg"),
              (6, born, None, "Berg"), (1, born, "Anna", "Berg"), (-9, born, "Ana", "Berg")]
    frame = spark.createDataFrame(people, "customer_id long, birthdate date, first_name string,"
                                          " last_name string")
    assert rows(spelling.customer_persons(frame)) == Counter(
        {(1, 5): 1, (5, 5): 1, (3, 5): 1, (-9, 5): 1, (2, 2): 1, (4, 4): 1, (6, 6): 1})


def best_split(days, prices, lines):
    """The cheapest split into periods, by trying all of them."""
    every = sorted(p for p, n in zip(prices, lines) for _ in range(n))
    cost = inspection.PERIOD_COST * every[(len(every) - 1) // 2]
    order = sorted(set(days))
    options = []
    for cuts in itertools.chain.from_iterable(
            itertools.combinations(range(1, len(order)), k) for k in range(len(order))):
        periods = []
        for a, b in zip((0, *cuts), (*cuts, len(order))):
            held = sorted(p for d, p, n in zip(days, prices, lines) for _ in range(n)
                          if order[a] <= d and (b == len(order) or d < order[b]))
            median = held[(len(held) - 1) // 2]
            periods.append((order[a], median, len(held), sum(abs(p - median) for p in held)))
        options.append((sum(p[3] for p in periods) + cost * len(periods), len(periods), cuts,
                        periods))
    return min(options)[3]


@pytest.mark.parametrize("seed", range(6))
def test_price_periods_equal_trying_all_splits(seed):
    rng = random.Random(seed)
    days = [rng.randrange(8) for _ in range(20)]
    prices = [float(rng.choice([10, 11, 60]) if d < 4 else rng.choice([30, 31])) for d in days]
    lines = [rng.randint(1, 5) for _ in days]
    got = inspection.split_prices(np.array(days), np.array(prices), np.array(lines))
    assert [tuple(map(float, p)) for p in got] == [
        tuple(map(float, p)) for p in best_split(days, prices, lines)]


def test_days_with_one_same_price_are_one_run():
    days, prices = np.array([0, 1, 1, 2, 3, 3, 4, 5]), np.array([0, 0, 0, 1, 1, 2, 1, 1])
    assert inspection.unbroken_days(days, prices).tolist() == [
        True, False, True, True, True, False]


def test_price_change_is_found(spark):
    start = dt.date(2024, 1, 1)
    lines = [("p-1 ", start + dt.timedelta(d), 10.0 if d < 30 else 20.0) for d in range(60)]
    lines += [("P-1", start, 900.0), (None, start, 1.0), ("P-1", None, 1.0), ("P-1", start, None)]
    sales = spark.createDataFrame(lines, "sls_prd_key string, sls_order_dt date, sls_price double")
    change = start + dt.timedelta(30)
    assert sorted(map(tuple, inspection.price_periods(sales).collect())) == [
        ("P-1", start, change, 10.0, 31, 890.0), ("P-1", change, None, 20.0, 30, 0.0)]


def test_superseded_copies(spark, warehouse):
    wh = Warehouse(spark)
    paths = []
    for _ in range(2):
        snapshot = new_snapshot_id()
        paths.append(wh.write(spark.range(5), "silver", "t", snapshot))
        wh.commit("s", snapshot, {"t": paths[-1]})
    (old,) = wh.superseded().collect()
    assert (old["table_name"], old["path"], old["age_days"]) == ("t", paths[0], 0)
    assert old["files"] > 0 and old["bytes"] > 0
    wh.commit("other", "x", {"t": paths[0]})
    assert wh.superseded().count() == 0
