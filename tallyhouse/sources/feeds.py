"""Read the six raw feeds with their declared schemas.

Feeds arrive either as Parquet tables (``<source_dir>/<feed>.parquet``) or as
delimited text files. Schemas are always declared, never inferred, so a
drifting extract fails loudly instead of changing types silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.schemas import DERIVED_ON_LOAD, FEEDS, FEEDS_BY_NAME, Feed


def feed_path(source_dir: str, feed: Feed | str) -> str:
    name = feed if isinstance(feed, str) else feed.name
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, feed: Feed | str) -> DataFrame:
    """Scan one Parquet feed with its declared schema (columns in declared order)."""
    f = FEEDS_BY_NAME[feed] if isinstance(feed, str) else feed
    return spark.read.schema(f.schema).parquet(feed_path(source_dir, f)).select(*f.columns)


def read_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six feeds by name."""
    return {f.name: read_feed(spark, source_dir, f) for f in FEEDS}


def read_feed_csv(spark: SparkSession, path: str, feed: Feed | str,
                  encoding: str | None = None, line_sep: str | None = "\r\n",
                  mode: str = "PERMISSIVE") -> DataFrame:
    """Typed, positional load of comma-separated extract files.

    One header line is skipped and fields bind by position. No quote
    character is recognised (quotes are data), outer spaces are kept and an
    empty field is NULL. In ``PERMISSIVE`` mode a line with a wrong type, too
    few or too many fields keeps its text in ``_corrupt_record``. Columns
    derived on load (the sales ``src_file``) come from the file name.
    """
    f = FEEDS_BY_NAME[feed] if isinstance(feed, str) else feed
    derived = DERIVED_ON_LOAD.get(f.name, ())
    fields = [x for x in f.schema.fields if x.name not in derived]
    if mode == "PERMISSIVE":
        fields.append(T.StructField("_corrupt_record", T.StringType()))
    reader = (spark.read.option("header", True)
              .option("quote", "")
              .option("escape", "")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("encoding", encoding or f.encoding)
              .option("dateFormat", "yyyy-MM-dd")
              .option("enforceSchema", True)
              .option("mode", mode))
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if mode == "PERMISSIVE":
        reader = reader.option("columnNameOfCorruptRecord", "_corrupt_record")
    df = reader.schema(T.StructType(fields)).csv(path)
    extra = ["_corrupt_record"] if mode == "PERMISSIVE" else []
    cols = [F.col("_metadata.file_name").alias(c) if c in derived else F.col(c)
            for c in f.columns]
    return df.select(*cols, *extra)
