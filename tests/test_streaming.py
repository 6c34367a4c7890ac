"""Streaming ingest and daily totals: exactly once across a stop and restart."""

import datetime as dt
import os
import tempfile
import time
from collections import Counter

from tallyhouse.schemas import CUSTOMERS, SALES
from tallyhouse.streaming import (
    CustomerStreamPaths, DailyStreamPaths, IngestPaths, customer_changes, daily_totals,
    ingested_sales, late_lines, run_daily_sales_stream, run_newest_customers, run_sales_ingest)
from tallyhouse.streaming.ingest import LISTING_TASKS, run_to_end, sales_file_stream

# Made-up extract files: (file name, lines). Each line is
# (order, product, customer, order_dt, ship_dt, due_dt, sales, qty, price).
FILES = [
    ("sales_details_20240101_00.csv", [
        ("SO1", "P-1", 1, 20240101, 20240105, 20240110, 10, 1, 10),
        ("SO2", "P-2", 2, 20231230, 20240102, 20240105, 20, 2, 10),
        ("SO2", "P-2", 2, 20231230, 20240102, 20240105, 20, 2, 10),
    ]),
    ("sales_details_20240301_00.csv", [
        ("SO3", "P-1", 1, 20240301, None, None, None, 3, 5),
        ("SO4", "P-3", None, 20231201, None, None, 7, 1, 7),
        ("SO5", "P-1", 3, 0, None, None, 5, 1, 5),
    ]),
    ("sales_details_20240302_00.csv", [
        ("SO6-WAY-TOO-LONG-ORDER-NUMBER-X", "P-1", 1, 20240302, None, None, 5, 1, 5),
        ("SO7", "p-1 ", 4, 20240131, None, None, 9, 3, 3),
        ("SO8", "P-2", 4, 20240130, None, None, 9, 3, 3),
    ]),
    ("sales_details_20240303_00.csv", [
        ("SO9", "P-2", 5, 20240303, None, None, -4, 2, 2),
        ("SO9", "P-2", 5, 20240303, None, None, -4, 2, 2),
    ]),
]


def land(spark, landing, files, start):
    """Deliver files one per ``src_file=`` folder, modification times in order."""
    for i, (name, lines) in enumerate(files):
        rows = [line + (name,) for line in lines]
        (spark.createDataFrame(rows, SALES.schema).coalesce(1)
         .write.mode("append").partitionBy("src_file").parquet(landing))
        stamp = time.time() - 1000 + start + i
        folder = os.path.join(landing, f"src_file={name}")
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (stamp, stamp))


def expected_daily():
    """Brute force: watermark per file = max order date of earlier files - 30 days."""
    seen_max, totals, late = None, {}, []
    for name, lines in FILES:
        mark = seen_max - dt.timedelta(days=30) if seen_max else None
        file_max = None
        for line in lines:
            if len(line[0]) > 25:
                continue
            try:
                d = dt.datetime.strptime(str(line[3]), "%Y%m%d").date()
            except ValueError:
                d = None
            if d is not None:
                file_max = max(file_max or d, d)
            if d is None:
                continue
            if mark is not None and d < mark:
                late.append((name, line[0], d))
                continue
            s, q, p = line[6], line[7], line[8]
            e = q * abs(p)
            amount = e if (s is None or s <= 0 or s != e) else s
            t = totals.setdefault(d, [0, 0, 0.0])
            t[0] += 1
            t[1] += q
            t[2] += amount
        if file_max is not None:
            seen_max = max(seen_max or file_max, file_max)
    return {d: tuple(v) for d, v in totals.items()}, Counter(late)


def test_daily_stream_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="daily-")
    paths = DailyStreamPaths(*(os.path.join(work, n) for n in
                               ("landing", "partials", "late", "progress", "checkpoint")))
    land(spark, paths.landing, FILES[:2], 0)
    run_daily_sales_stream(spark, paths, max_files_per_trigger=1)
    land(spark, paths.landing, FILES[2:], 2)
    run_daily_sales_stream(spark, paths, max_files_per_trigger=2)
    want_totals, want_late = expected_daily()
    got = {r["order_date"]: (r["lines"], r["units"], r["revenue"])
           for r in daily_totals(spark, paths).collect()}
    assert got == want_totals
    got_late = Counter((r["src_file"], r["order_number"], r["order_date"])
                       for r in late_lines(spark, paths).collect())
    assert got_late == want_late
    assert all(r["days_behind"] >= 1 for r in late_lines(spark, paths).collect())


def test_a_file_in_two_parts_has_one_watermark(spark):
    work = tempfile.mkdtemp(prefix="daily-parts-")
    paths = DailyStreamPaths(*(os.path.join(work, n) for n in
                               ("landing", "partials", "late", "progress", "checkpoint")))
    name, lines = FILES[0]
    old = ("SO0", "P-1", 1, 20230701, None, None, 4, 1, 4)
    for start, part in enumerate(([(name, lines)], [(name, [old])])):
        land(spark, paths.landing, part, start)
        run_daily_sales_stream(spark, paths)
    assert late_lines(spark, paths).count() == 0
    assert {r["order_date"]: r["lines"] for r in daily_totals(spark, paths).collect()} == {
        dt.date(2023, 7, 1): 1, dt.date(2023, 12, 30): 2, dt.date(2024, 1, 1): 1}


def test_ingest_is_exactly_once(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    paths = IngestPaths(*(os.path.join(work, n) for n in
                          ("landing", "table", "quarantine", "checkpoint")))
    land(spark, paths.landing, FILES[:3], 0)
    run_sales_ingest(spark, paths, max_files_per_trigger=2)
    run_sales_ingest(spark, paths)
    land(spark, paths.landing, FILES[3:] + FILES[:1], 3)
    run_sales_ingest(spark, paths)
    table = ingested_sales(spark, paths).collect()
    distinct_lines = {line + (name,) for name, lines in FILES for line in lines
                      if len(line[0]) <= 25}
    assert len(table) == len(distinct_lines)
    assert spark.read.parquet(paths.quarantine).count() == 1


def test_newest_customer_changes_across_restarts(spark, tmp_path):
    """Out of order arrival: one row per change, and in the end the batch result."""
    day = dt.date
    first = [(1, "CU1", " Ann ", "Berg", "S", "F", day(2024, 1, 5)),
             (1, "CU1", "Ann", "Old", "S", "F", day(2023, 1, 5)),
             (2, "CU2", "Bo", "Dahl", "M", None, None), (None, "TMP", "x", "y", None, None, None),
             (7, "WIDER-THAN-DECLARED", "Eve", "Lind", "S", "F", day(2024, 1, 1))]
    second = [(1, "CU1", "Ann", "Late", "S", "F", day(2022, 1, 1)),
              (2, "CU2", "Bo", "Dahl", "M", "M", day(2020, 1, 1)),
              (3, "CU3", "Cy", "Ek", "S", "M", day(2024, 2, 2))]
    third = [(1, "CU1", "Ann", "Falk", "M", "F", day(2024, 3, 3)), *first]
    paths = CustomerStreamPaths(*(str(tmp_path / n) for n in ("landing", "changes", "checkpoint")))
    for batch in (first, second, third):
        (spark.createDataFrame(batch, CUSTOMERS.schema).coalesce(1)
         .write.mode("append").parquet(paths.landing))
        run_newest_customers(spark, paths)
    got = {(r["cst_id"], r["change"]): (r["cst_lastname"], r["cst_create_date"], r["replaced_date"])
           for r in customer_changes(spark, paths).collect()}
    assert got == {(1, 1): ("Berg", day(2024, 1, 5), None), (2, 1): ("Dahl", None, None),
                   (2, 2): ("Dahl", day(2020, 1, 1), None), (3, 1): ("Ek", day(2024, 2, 2), None),
                   (1, 2): ("Falk", day(2024, 3, 3), day(2024, 1, 5))}


def test_many_landed_files_are_listed_by_few_tasks(spark, tmp_path):
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, during = spark.conf.get(setting), []
    land(spark, str(tmp_path / "landing"), FILES[:1], 0)
    run_to_end(spark, lambda: (
        sales_file_stream(spark, str(tmp_path / "landing"), 10)
        .writeStream.foreachBatch(lambda df, i: during.append(spark.conf.get(setting)))
        .option("checkpointLocation", str(tmp_path / "checkpoint"))))
    assert during == [str(LISTING_TASKS)] and spark.conf.get(setting) == before
