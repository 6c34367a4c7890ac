"""Exactly-once ingest of sales extract files into the clean sales table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.silver import clean_sales
from tallyhouse.schemas import SALES
from tallyhouse.sources.widths import fits_widths, width_violations


#: Tasks that list the landed files of a stream; Spark would take one for each file or folder.
LISTING_TASKS = 32
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class IngestPaths:
    """Folders of one ingest pipeline (all on a shared file system)."""

    landing: str
    table: str
    quarantine: str
    checkpoint: str


def sales_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int
                      ) -> DataFrame:
    """Stream of delivered sales lines, read with the declared schema.

    Files are taken oldest first, at most ``max_files_per_trigger`` per
    micro-batch.
    """
    return (spark.readStream.schema(SALES.schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def run_to_end(spark: SparkSession, stream: Callable[[], DataStreamWriter]) -> None:
    """Define and run a stream over everything that has landed, then stop.

    A landing folder may hold a great many small files, which are listed again for each
    run. Sources list with the session's settings, so it gets its own back at the end.
    """
    before = spark.conf.get(_LISTING)
    spark.conf.set(_LISTING, LISTING_TASKS)
    try:
        stream().trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(_LISTING, before)


def ingest_batch(batch: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    """Clean one micro-batch and add the lines that no earlier batch has stored.

    Exact repeats (all ten delivered columns equal) are stored once, also if an
    extract is delivered again or in parts over several batches. Each batch
    owns one folder of the table and only looks at those before it, so a
    replayed batch replaces its own rows with the same ones.
    """
    spark = batch.sparkSession
    fits = fits_widths(SALES)
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (width_violations(batch.filter(~fits), SALES)
         .write.mode("overwrite").parquet(f"{paths.quarantine}/batch_id={batch_id}"))
        # Null flags keep lines apart whose values only differ in their columns.
        line = F.xxhash64(*[x for c in SALES.columns for x in (F.col(c), F.col(c).isNull())])
        lines = batch.filter(fits).dropDuplicates(SALES.columns).withColumn("line_id", line)
        if batch_id > 0:
            stored = (spark.read.schema("src_file string, line_id bigint, batch_id bigint")
                      .option("basePath", paths.table).parquet(paths.table)
                      .filter(F.col("batch_id") < batch_id).select("src_file", "line_id"))
            lines = lines.join(stored, ["src_file", "line_id"], "left_anti")
        (clean_sales(lines, keep=("src_file", "line_id")).write.mode("overwrite")
         .parquet(f"{paths.table}/batch_id={batch_id}"))
    finally:
        batch.unpersist()


def run_sales_ingest(spark: SparkSession, paths: IngestPaths,
                     max_files_per_trigger: int = 100) -> None:
    """Ingest every file now in the landing folder, then stop.

    Progress is recorded in ``paths.checkpoint``: a later call resumes after
    the last committed micro-batch.
    """
    run_to_end(spark, lambda: (
        sales_file_stream(spark, paths.landing, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, i: ingest_batch(df, i, paths))
        .option("checkpointLocation", paths.checkpoint)))


def ingested_sales(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The clean sales table the ingest maintains (nine clean columns plus src_file)."""
    cols = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
            "sls_due_dt", "sls_sales", "sls_quantity", "sls_price", "src_file"]
    return spark.read.parquet(paths.table).select(*cols)
