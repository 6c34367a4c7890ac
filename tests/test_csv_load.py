"""Loading the delimited extracts: typed rows, malformed lines, widths, missing files."""

import os
import tempfile
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tallyhouse import jobs
from tallyhouse.plans.gold import star_from_warehouse
from tallyhouse.schemas import CSV_LAYOUT, FEEDS
from tallyhouse.sources.storage import Warehouse

# Made-up extract files. Each holds good rows plus planted faults: a wrong
# type, a short row, an extra field, an over-wide value and quoted text.
FILES = {
    "crm_cust_info": [
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        "1,CU00000001, Ann ,Lee ,s,f,2020-01-01",
        "x2,CU00000002,Bo,Kim,S,,2020-02-01",
        "3,CU000000031234,Cy,Orr,X,U,2020-03-01",
        '4,CU00000004,"Di",Fox,,,2020-04-01',
    ],
    "crm_prd_info": [
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        "10,AA-BB-P-1,Frame1,10,M,2020-01-01,2019-01-01",
        "11,AA-BB-P-1,Frame2,,r ,2021-01-01",
    ],
    "crm_sales_details": [
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,"
        "sls_sales,sls_quantity,sls_price",
        "SO01,P-1,1,20200301,20200308,20200313,100,2,50",
        "SO02,P-2,2,0,20240229,20230229,,2,50",
        "SO03,P-3,3,12345,2010123,201012345,0,2,50,99",
    ],
    "erp_cust_az12": ["cid,bdate,gen", "NASCU00000001,1980-05-05,M", "CU2,not-a-date,F"],
    "erp_loc_a101": ["cid,cntry", "CU-00000001,DE", "CU-0000-0002, usa"],
    "erp_px_cat_g1v2": ["id,cat,subcat,maintenance", "AA_BB,Parts,Frames,Yes"],
}

EXPECTED = {  # feed: (accepted, rejected)
    "crm_cust_info": (2, 2), "crm_prd_info": (1, 1), "crm_sales_details": (2, 1),
    "erp_cust_az12": (1, 1), "erp_loc_a101": (2, 0), "erp_px_cat_g1v2": (1, 0),
}


def write_extracts(root, skip=()):
    for feed, lines in FILES.items():
        if feed in skip:
            continue
        name = CSV_LAYOUT[feed].replace("*", "_20240101_00")
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as out:
            out.write("\r\n".join(lines) + "\r\n")


def test_csv_load_routes_every_line(spark, warehouse):
    root = tempfile.mkdtemp(prefix="extracts-")
    write_extracts(root)
    report = {r[0]: (r[1], r[2]) for r in jobs.load_bronze_files(spark, root).collect()}
    assert report == EXPECTED
    wh = Warehouse(spark)
    for feed in FEEDS:
        assert wh.table("bronze", feed.name).schema == feed.schema
    customers = wh.table("bronze", "crm_cust_info").orderBy("cst_id").collect()
    assert [r["cst_firstname"] for r in customers] == [" Ann ", '"Di"']
    sales = wh.table("bronze", "crm_sales_details").collect()
    assert {r["src_file"] for r in sales} == {"sales_details_20240101_00.csv"}
    rejects = wh.table("bronze", "load_rejects").collect()
    assert [(r["feed"], r["column_name"], r["length"]) for r in rejects] == [
        ("crm_cust_info", "cst_key", 14)]
    bad = {(r["feed"], r["line"]) for r in wh.table("bronze", "malformed_lines").collect()}
    assert ("crm_cust_info", "x2,CU00000002,Bo,Kim,S,,2020-02-01") in bad
    assert ("crm_sales_details", "SO03,P-3,3,12345,2010123,201012345,0,2,50,99") in bad
    assert len(bad) == 4


def test_csv_load_stops_on_missing_file_or_too_many_rejects(spark, warehouse):
    root = tempfile.mkdtemp(prefix="extracts-")
    write_extracts(root)
    jobs.load_bronze_files(spark, root)
    wh = Warehouse(spark)
    published = wh.latest("bronze").snapshot
    with pytest.raises(jobs.TooManyRejects):
        jobs.load_bronze_files(spark, root, max_rejects=1)
    partial = tempfile.mkdtemp(prefix="extracts-")
    write_extracts(partial, skip={"erp_loc_a101"})
    with pytest.raises(AnalysisException):
        jobs.load_bronze_files(spark, partial)
    assert wh.latest("bronze").snapshot == published
    assert {f.name for f in FEEDS} <= set(wh.latest("bronze").tables)


def test_extracts_reach_the_star_and_are_replaced(spark, warehouse):
    root = tempfile.mkdtemp(prefix="extracts-")
    write_extracts(root)

    def load():
        return sorted(tuple(r) for r in jobs.extracts_to_star(spark, root, date(2025, 1, 1))
                      .select("order_number", "product_number", "category", "customer_id",
                              "last_name", "country", "sales_amount").collect())

    first = load()
    assert first == [("SO01", "P-1", "Parts", 1, "Lee", "Germany", 100.0),
                     ("SO02", None, None, None, None, None, 100.0)]
    assert load() == first
    with open(os.path.join(root, "source_crm", "sales_details_20240101_00.csv"), "w",
              newline="") as out:
        out.write(FILES["crm_sales_details"][0] + "\r\nSO07,p-1,4,20240301,0,0,8,1,8\r\n")
    assert load() == [("SO07", "P-1", "Parts", 4, "Fox", None, 8.0)]
    assert star_from_warehouse(spark).fact_sales.count() == 1
