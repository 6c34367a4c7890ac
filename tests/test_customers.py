"""Customer history, upserts, stable keys and identity clusters."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import customers
from tallyhouse.plans.bronze import bronze_table
from tallyhouse.plans.silver import silver_customers
from tallyhouse.schemas import CUSTOMERS
from tallyhouse.sources.storage import Warehouse
from tests.conftest import data_dir
from tests.oracle import assert_same, duck_rows, normalized


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_history_matches_reference_sql(spark, dataset):
    folder = data_dir(dataset)
    assert_same(customers.customer_history_scd2(spark, folder), folder,
                customers.CUSTOMER_HISTORY_SCD2_SQL)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_upserts_converge_to_silver(spark, warehouse, dataset):
    folder = data_dir(dataset)
    state = customers.upsert_customer_state(spark, folder)
    want = silver_customers(spark, folder)
    assert normalized(state.collect()) == normalized(want.collect())


def test_upsert_is_order_independent_and_idempotent(spark, warehouse):
    folder = data_dir("odd")
    bronze = bronze_table(spark, folder, CUSTOMERS)
    wh = Warehouse(spark)
    batches = customers.delivery_batches(bronze)
    for batch in list(reversed(batches)) + batches[:2]:
        state = customers.merge_customer_batch(spark, batch, wh, "state_a")
    got = customers.customer_state_view(state)
    assert normalized(got.collect()) == normalized(silver_customers(spark, folder).collect())


def test_stable_keys_never_change(spark, warehouse):
    folder = data_dir("odd")
    bronze = bronze_table(spark, folder, CUSTOMERS)
    wh = Warehouse(spark)
    old = customers.assign_stable_keys(
        spark, bronze.filter(F.year("cst_create_date") <= 2022), wh, "keys_a")
    new = customers.assign_stable_keys(spark, bronze, wh, "keys_a")
    old_map = {r["customer_id"]: r["customer_key"] for r in old.collect()}
    new_map = {r["customer_id"]: r["customer_key"] for r in new.collect()}
    assert all(new_map[i] == k for i, k in old_map.items())
    fresh = sorted(k for i, k in new_map.items() if i not in old_map)
    assert fresh == list(range(len(old_map) + 1, len(new_map) + 1))
    assert sorted(new_map.values()) == list(range(1, len(new_map) + 1))


def _normalize(key):
    flat = key.upper().replace("-", "").replace(" ", "")
    return flat[3:] if flat.startswith("NAS") else flat


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, dataset):
    folder = data_dir(dataset)
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           customers.customer_identity_clusters(spark, folder).collect()}
    accepted = "WITH " + customers.ACCEPTED_FEEDS_SQL
    crm = duck_rows(folder, accepted + " SELECT cst_id, cst_key FROM bronze_crm_cust_info")
    erp = duck_rows(folder, accepted + " SELECT cid FROM bronze_erp_cust_az12 "
                                       "UNION ALL SELECT cid FROM bronze_erp_loc_a101")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid, key in crm:
        if cid is not None:
            find(("cst_id", str(cid)))
        k = _normalize(key) if key is not None else ""
        if k:
            find(("key", k))
        if cid is not None and k:
            parent[find(("cst_id", str(cid)))] = find(("key", k))
    for (cid,) in erp:
        k = _normalize(cid) if cid is not None else ""
        if k:
            find(("key", k))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        keys = [v for t, v in members if t == "key"]
        for node in members:
            want[node] = (min(keys) if keys else None, len(members))
    assert got == want
