"""Daily sales totals from arriving extract files, with late lines set aside.

Before a file is processed the watermark is the latest order date seen in all
earlier files minus an allowed lateness (30 days). Lines ordered before the
watermark are late: they are written to a side table instead of the totals.
Files are ordered by name; a micro-batch may hold several files, each with its
own watermark.

Per micro-batch three small outputs are written, each replacing the slice of
its batch id: per-day partial totals, late lines and the latest order date of
each file, for the batches to come. The final totals add up the partials.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.plans.silver import clean_sales
from tallyhouse.schemas import SALES
from tallyhouse.sources.widths import fits_widths
from tallyhouse.streaming.ingest import run_to_end, sales_file_stream

ALLOWED_LATENESS = timedelta(days=30)


@dataclass(frozen=True)
class DailyStreamPaths:
    landing: str
    partials: str
    late: str
    progress: str
    checkpoint: str


def _recorded_files(spark: SparkSession, progress: str, batch_id: int) -> DataFrame | None:
    """(src_file, file_max) of the files in all batches before ``batch_id``.

    Every batch records its files, so only the first has nothing to read.
    """
    if batch_id == 0:
        return None
    return (spark.read.schema("src_file string, file_max date, batch_id bigint").parquet(progress)
            .filter(F.col("batch_id") < batch_id).select("src_file", "file_max"))


def latest_dates(lines: DataFrame) -> DataFrame:
    """(src_file, file_max): the latest order date of each file."""
    return lines.groupBy("src_file").agg(F.max("sls_order_dt").alias("file_max"))


def watermarks(files: DataFrame, recorded: DataFrame | None, lateness: timedelta) -> DataFrame:
    """(src_file, watermark) for the ``files`` of one batch.

    Files with a smaller name are earlier ones, whichever batch they came in. A
    file that arrives in parts is therefore never earlier than itself. The
    window sees one row for each file.
    """
    known = files.withColumn("_own", F.lit(True))
    if recorded is not None:
        known = known.unionByName(recorded.withColumn("_own", F.lit(False)))
    earlier = F.max("file_max").over(
        Window.orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1))
    return (known.groupBy("src_file").agg(F.max("file_max").alias("file_max"),
                                          F.max("_own").alias("_own"))
            .withColumn("watermark", F.date_sub(earlier, lateness.days))
            .filter("_own").select("src_file", "watermark"))


def daily_batch(batch: DataFrame, batch_id: int, paths: DailyStreamPaths,
                lateness: timedelta = ALLOWED_LATENESS) -> None:
    spark = batch.sparkSession
    # Three outputs read this batch: scan its files once.
    lines = clean_sales(batch.filter(fits_widths(SALES)), keep=("src_file",)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        _write_daily_outputs(spark, lines, batch_id, paths, lateness)
    finally:
        lines.unpersist()


def _write_daily_outputs(spark: SparkSession, lines: DataFrame, batch_id: int,
                         paths: DailyStreamPaths, lateness: timedelta) -> None:
    # Stored first: this reads the batch once, and the two other outputs need only the result.
    recorded = f"{paths.progress}/batch_id={batch_id}"
    latest_dates(lines).coalesce(1).write.mode("overwrite").parquet(recorded)
    files = spark.read.schema("src_file string, file_max date").parquet(recorded)
    marks = watermarks(files, _recorded_files(spark, paths.progress, batch_id), lateness)
    # One row per file of this micro-batch (bounded by maxFilesPerTrigger).
    marked = lines.join(F.broadcast(marks), "src_file")
    late = F.col("watermark").isNotNull() & (F.col("sls_order_dt") < F.col("watermark"))
    (marked.filter(late).select(
        "src_file", F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_key"), F.col("sls_order_dt").alias("order_date"),
        "watermark", F.datediff("watermark", "sls_order_dt").cast("int").alias("days_behind"))
     .write.mode("overwrite").parquet(f"{paths.late}/batch_id={batch_id}"))
    (marked.filter(~late & F.col("sls_order_dt").isNotNull())
     .groupBy(F.col("sls_order_dt").alias("order_date"))
     .agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_quantity").alias("units"),
          F.sum("sls_sales").alias("revenue"))
     .write.mode("overwrite").parquet(f"{paths.partials}/batch_id={batch_id}"))


def run_daily_sales_stream(spark: SparkSession, paths: DailyStreamPaths,
                           max_files_per_trigger: int = 100,
                           lateness: timedelta = ALLOWED_LATENESS) -> None:
    """Process every file now in the landing folder, then stop (resumable)."""
    run_to_end(spark, lambda: (
        sales_file_stream(spark, paths.landing, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, i: daily_batch(df, i, paths, lateness))
        .option("checkpointLocation", paths.checkpoint)))


def daily_totals(spark: SparkSession, paths: DailyStreamPaths) -> DataFrame:
    """Final totals per order date: lines, units and revenue of on-time lines."""
    return (spark.read.parquet(paths.partials).groupBy("order_date")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").alias("revenue")))


def late_lines(spark: SparkSession, paths: DailyStreamPaths) -> DataFrame:
    """Every line set aside as late, with its file's watermark."""
    return spark.read.parquet(paths.late).select(
        "src_file", "order_number", "product_key", "order_date", "watermark", "days_behind")
