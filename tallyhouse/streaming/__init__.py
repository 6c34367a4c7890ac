"""Incremental processing of arriving extract files with Structured Streaming.

Extract files land in a folder; a file-source stream picks them up in order
and ``foreachBatch`` applies the same cleansing as the batch warehouse.
Every write is keyed by the extract file or the micro-batch id and replaces
exactly that slice, so replaying a batch after a failure is harmless and the
stream checkpoint gives exactly-once results across stops and restarts.
What is known of customers is read from the changes of earlier batches.
"""

from tallyhouse.streaming.customers import (
    CustomerStreamPaths, customer_changes, run_newest_customers)
from tallyhouse.streaming.daily import (
    DailyStreamPaths, daily_totals, late_lines, run_daily_sales_stream)
from tallyhouse.streaming.ingest import IngestPaths, ingested_sales, run_sales_ingest

__all__ = ["CustomerStreamPaths", "DailyStreamPaths", "IngestPaths", "customer_changes",
           "daily_totals", "ingested_sales", "late_lines", "run_daily_sales_stream",
           "run_newest_customers", "run_sales_ingest"]
