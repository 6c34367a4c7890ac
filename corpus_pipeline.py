"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes (spark, docs, source_dir) and works on all that the stage
before it kept. Labels and benchmark items come from ``source_dir``. All stages
but the last return the columns of ``docs``, which may have any names: columns
that a stage adds for itself take names that are free.

Stages that compare documents decide on narrow tables and then fetch the chosen
rows by number. That join never depends on how small the list is, so each text is
shuffled once, whatever the amount of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination, mixing, quality_rules, simhash, toxicity
from tallyhouse.llm.scratch import stored

#: Words that a benchmark item needs to give a document away.
MIN_ITEM_WORDS = 4


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, followed by underscores if ``docs`` has such a column (in any case)."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove documents from their language's toxicity threshold on.

    Null and empty texts are scored like any other; repeated rows fare alike.
    """
    every = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = toxicity.train_toxicity_model(
        every, spark.read.parquet(f"{source_dir}/labels.parquet"))
    score = free_name(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, score).filter(
        F.col(score) < toxicity.language_threshold(model)).select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove documents that the base rules or the quality model reject.

    Null and empty texts have too few words and go; repeated rows fare alike.
    """
    every = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = quality_rules.train_rule_model(
        every, spark.read.parquet(f"{source_dir}/labels.parquet"))
    verdict = free_name(docs, "quality")
    return quality_rules.judge_quality(docs, model, verdict).filter(f"{verdict}.kept").select(
        docs.columns)


def with_row_keys(docs: DataFrame, columns: list[str], name: str) -> tuple[DataFrame, str, str]:
    """Store the rows with a hash of their ``columns`` and a number; returns both names.

    Ids may be null or repeat; the number still tells rows apart, and the hash
    puts rows of the same id in an order that doesn't depend on how they are spread.
    """
    content, row = free_name(docs, "content"), free_name(docs, "row")
    return stored(docs.select("*", F.xxhash64(*columns).alias(content),
                              F.monotonically_increasing_id().alias(row)), name), content, row


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id.

    Null ids come last. Rows of different groups stay, also if they share an id.
    Texts without words, null ones too, form one group.
    """
    code = free_name(docs, "code")
    rows, content, row = with_row_keys(simhash.with_fingerprint(docs, column=code), docs.columns,
                                       "fingerprinted")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(content).alias("hash"),
                     F.col(row).alias("row"))
    firsts = stored(rows.groupBy(F.col(code).alias("fingerprint"))
                    .agg(F.min(order).alias("first")), "first-rows")
    kept = (simhash.with_group_root(firsts).groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first.row").alias(row)))
    return rows.join(kept.hint("shuffle_hash"), row, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item; null and empty texts contain none.

    Items of fewer than ``MIN_ITEM_WORDS`` words occur in any text and don't count.
    """
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet").filter(
        F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+")) >= MIN_ITEM_WORDS)
    items = free_name(docs, "items")
    return decontamination.with_benchmark_items(docs, benchmark, items).filter(
        F.size(items) == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that the mix takes, with their number of ``copies``.

    Repeated rows are drawn one by one. If ``docs`` has a column ``copies``, the new
    one is named ``copies_``.
    """
    rows, content, row = with_row_keys(docs, docs.columns, "rows-to-mix")
    copies = free_name(docs, "copies")
    narrow = rows.select("doc_id", "source", "text", F.col(content).alias("_content"),
                         F.col(row).alias("_row"))
    taken = (mixing.mix_sources(narrow, keys=("_content", "_row")).filter("copies > 0")
             .select(F.col("_row").alias(row), F.col("copies").alias(copies)))
    return rows.join(taken.hint("shuffle_hash"), row).select(*docs.columns, copies)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("SimHash near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-").lower())
    return docs
