"""Warehouse storage: immutable table snapshots published through a commit log.

Every write goes to a fresh snapshot folder ``<root>/<layer>/<table>/<id>``.
Nothing is visible until a commit record naming the snapshots is written under
``<root>/_commits/<scope>``; readers always resolve the newest record. Publishing a
set of tables is therefore atomic (one record), a failed run leaves the
previous tables readable, and no table is ever overwritten while being read.
Each commit record is a small JSON file in a folder of its own, written through
Spark's output committer: it appears all at once on any Hadoop-compatible file
system, and jobs that publish at the same time don't touch each other's files.

Tables that grow out of their own last version are published by :meth:`Warehouse.update`.
Its record takes a name that only one successor of a commit can have, so of two jobs that
build on the same version one is told to build again.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.session import warehouse_root

COMMIT_SCHEMA = T.StructType([
    T.StructField("scope", T.StringType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("committed_at", T.LongType()),
    T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
    T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
])


def new_snapshot_id() -> str:
    """Sortable, unique snapshot id: milliseconds then a random suffix."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


@dataclass
class Commit:
    scope: str
    snapshot: str
    tables: dict[str, str]
    counts: dict[str, int]
    committed_at: int = 0


#: Local file systems look for the target first and rename then; one job at a time may do so.
_RENAMING = threading.Lock()


class Warehouse:
    """Snapshots and commit log under one root folder (shared file system)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    def snapshot_path(self, layer: str, table: str, snapshot: str) -> str:
        return f"{self.root}/{layer}/{table}/{snapshot}"

    def write(self, df: DataFrame, layer: str, table: str, snapshot: str,
              partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as a new, not yet visible snapshot; returns its path."""
        path = self.snapshot_path(layer, table, snapshot)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def write_all(self, tables: Mapping[str, DataFrame], layer: str, snapshot: str
                  ) -> dict[str, str]:
        """Write independent tables side by side; returns each one's path.

        Small tables leave most of a cluster idle, so their jobs share it.
        """
        with ThreadPoolExecutor(max(1, len(tables))) as pool:
            paths = pool.map(lambda name: self.write(tables[name], layer, name, snapshot), tables)
            return dict(zip(tables, paths))

    def _log(self, scope: str) -> str:
        return f"{self.root}/_commits/scope={scope}"

    def _write_record(self, commit: Commit, path: str) -> None:
        record = [(commit.scope, commit.snapshot, commit.committed_at, commit.tables,
                   commit.counts)]
        self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.json(path)

    def commit(self, scope: str, snapshot: str, tables: dict[str, str],
               counts: dict[str, int] | None = None) -> Commit:
        """Publish ``tables`` (name -> snapshot path) under ``scope`` in one record."""
        commit = Commit(scope, snapshot, dict(tables),
                        {k: int(v) for k, v in (counts or {}).items()}, int(time.time() * 1000))
        self._write_record(commit, f"{self._log(scope)}/{new_snapshot_id()}")
        return commit

    def update(self, scope: str, build: Callable[[Commit | None, str], dict[str, str]],
               attempts: int = 20) -> Commit:
        """Publish the tables that ``build`` makes from the newest commit of ``scope``.

        ``build(newest, snapshot)`` writes them as ``snapshot`` and returns their paths. If
        another job has published since ``newest``, nothing is published and ``build`` runs
        again on that job's commit, so no update is lost. This holds wherever a rename is
        atomic and never replaces its target, as on HDFS. On a local disk it holds
        within one process. All writers of such a scope must use this method.
        """
        for _ in range(attempts):
            newest, snapshot = self.latest(scope), new_snapshot_id()
            tables = build(newest, snapshot)
            # Later than the commit before, even if this machine's clock is behind.
            now = max(int(time.time() * 1000), newest.committed_at + 1 if newest else 0)
            commit = Commit(scope, snapshot, dict(tables), {}, now)
            # Readers pass over folders that begin with an underscore.
            waiting = f"{self.root}/_commits/_waiting/{snapshot}"
            self._write_record(commit, waiting)
            before = newest.snapshot if newest else "nothing"
            if self._rename_to_new(waiting, f"{self._log(scope)}/after-{before}"):
                return commit
        raise RuntimeError(f"{scope}: other jobs published first {attempts} times in a row")

    def _rename_to_new(self, source: str, target: str) -> bool:
        """Rename a folder; False if ``target`` exists."""
        context = self.spark.sparkContext
        hadoop, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
        old, new = hadoop.Path(source), hadoop.Path(target)
        new.getFileSystem(conf).mkdirs(new.getParent())
        plain = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        with _RENAMING:
            try:
                hadoop.FileContext.getFileContext(old.toUri(), conf).rename(old, new, plain)
            except Py4JJavaError as error:
                if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
                    raise
                return False
        return True

    def commits(self) -> DataFrame:
        """Every commit of every scope (:data:`COMMIT_SCHEMA`)."""
        return (self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                .json(f"{self.root}/_commits"))

    def superseded(self) -> DataFrame:
        """Table copies that a later commit of their scope has replaced.

        One row per copy: table_name, path, files, bytes, created_at, replaced_at and
        age_days, the time since it was replaced. A copy that any scope's newest commit
        still names isn't listed. Nothing is removed: that is left to the operator.
        File sizes come from Spark's listing of the folders; no file is opened.
        """
        w = Window.partitionBy("scope").orderBy("committed_at", "snapshot")
        named = (self.commits().withColumn("replaced_at", F.lead("committed_at").over(w))
                 .select("replaced_at", "committed_at", F.explode("tables")
                         .alias("table_name", "path")))
        old = (named.groupBy("path").agg(
            F.min("table_name").alias("table_name"), F.min("committed_at").alias("created_at"),
            F.max("replaced_at").alias("replaced_at"),
            F.bool_or(F.col("replaced_at").isNull()).alias("current"))
            .filter("NOT current"))
        # Listings name the file system in front of a path; records may not.
        bare = F.regexp_replace("path", "^[a-zA-Z0-9+.-]+:(//[^/]*)?", "")
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").load(self.root)
                 .groupBy(F.regexp_replace(bare, "/[^/]*$", "").alias("folder"))
                 .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))
        sized = old.join(files, bare == F.col("folder"), "left")
        return sized.select(
            "table_name", "path", F.coalesce("files", F.lit(0)).alias("files"),
            F.coalesce("bytes", F.lit(0)).alias("bytes"),
            F.timestamp_millis("created_at").alias("created_at"),
            F.timestamp_millis("replaced_at").alias("replaced_at"),
            F.datediff(F.current_timestamp(), F.timestamp_millis("replaced_at")).alias("age_days"))

    def latest(self, scope: str, snapshot: str | None = None) -> Commit | None:
        """The newest commit of ``scope`` (or of one ``snapshot`` in it), or None."""
        try:
            log = (self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                   .json(self._log(scope)))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        row = (log.filter(F.col("scope") == scope)
               .filter(F.lit(True) if snapshot is None else F.col("snapshot") == snapshot)
               .orderBy(F.col("committed_at").desc(), F.col("snapshot").desc()).first())
        if row is None:
            return None
        return Commit(row["scope"], row["snapshot"], dict(row["tables"] or {}),
                      dict(row["counts"] or {}), row["committed_at"])

    def table(self, scope: str, name: str) -> DataFrame:
        """Read the published snapshot of table ``name`` in ``scope``."""
        commit = self.latest(scope)
        if commit is None or name not in commit.tables:
            raise KeyError(f"{scope}.{name} has not been published")
        return self.spark.read.parquet(commit.tables[name])

    def publish_views(self, scope: str, prefix: str = "") -> list[str]:
        """Register every table of the newest ``scope`` commit as a temporary view.

        Dots in table names become underscores (``gold.fact_sales`` ->
        ``gold_fact_sales``); views are replaced, so they always show one
        consistent publication.
        """
        commit = self.latest(scope)
        if commit is None:
            return []
        names = []
        for name, path in commit.tables.items():
            view = prefix + name.replace(".", "_").replace("/", "_")
            self.spark.read.parquet(path).createOrReplaceTempView(view)
            names.append(view)
        return names
