"""Changes of each customer's newest record while CRM records arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.customers import OTHER_COLUMNS
from tallyhouse.plans.silver import decode_customer_columns
from tallyhouse.schemas import CUSTOMERS
from tallyhouse.sources.widths import fits_widths
from tallyhouse.streaming.ingest import run_to_end


@dataclass(frozen=True)
class CustomerStreamPaths:
    """Folders of one stream of customer changes (all on a shared file system)."""

    landing: str
    changes: str
    checkpoint: str


def newest_records(records: DataFrame) -> DataFrame:
    """(cst_id, record): each customer's newest record, as the batch warehouse picks it.

    Records compare by latest create date first, then by the smallest values; the first
    is the newest. Records without an id belong to no customer and are left out.
    """
    age = F.coalesce(-F.unix_date("cst_create_date"), F.lit((1 << 31) - 1)).alias("age")
    return (records.filter(fits_widths(CUSTOMERS)).filter("cst_id IS NOT NULL").groupBy("cst_id")
            .agg(F.min(F.struct(age, *OTHER_COLUMNS, "cst_create_date")).alias("record")))


def customer_batch(records: DataFrame, batch_id: int, paths: CustomerStreamPaths) -> None:
    """Write a row for each customer whose newest record this micro-batch changes.

    ``change`` counts a customer's changes from 1 and ``replaced_date`` is the create
    date of the record before. The changes of earlier batches tell what was known; each
    batch owns one folder, so a replayed batch replaces its own rows with the same ones.
    """
    newest = newest_records(records)
    if batch_id > 0:
        kept = f"cst_id bigint, change bigint, batch_id bigint, record {_type(newest, 'record')}"
        known = (records.sparkSession.read.schema(kept).parquet(paths.changes)
                 .filter(F.col("batch_id") < batch_id).groupBy("cst_id")
                 .agg(F.max("change").alias("_changes"), F.min("record").alias("_known")))
        newest = newest.join(known, "cst_id", "left").filter(
            F.col("_known").isNull() | (F.col("record") < F.col("_known")))
        replaced, change = F.col("_known.cst_create_date"), F.coalesce("_changes", F.lit(0)) + 1
    else:
        replaced, change = F.lit(None).cast("date"), F.lit(1)
    (newest.select("cst_id", "record", "record.*", replaced.alias("replaced_date"),
                   change.cast("bigint").alias("change"))
     .select("cst_id", "cst_key", *decode_customer_columns(), "cst_create_date",
             "replaced_date", "change", "record")
     .write.mode("overwrite").parquet(f"{paths.changes}/batch_id={batch_id}"))


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def run_newest_customers(spark: SparkSession, paths: CustomerStreamPaths) -> None:
    """Take in all records that have landed, then stop; a later call goes on from there.

    Several changes of a customer within one micro-batch give one row.
    """
    run_to_end(spark, lambda: (
        spark.readStream.schema(CUSTOMERS.schema).parquet(paths.landing)
        .writeStream.foreachBatch(lambda df, i: customer_batch(df, i, paths))
        .option("checkpointLocation", paths.checkpoint)))


def customer_changes(spark: SparkSession, paths: CustomerStreamPaths) -> DataFrame:
    """All changes that the stream has emitted."""
    return spark.read.parquet(paths.changes).drop("record", "batch_id")
