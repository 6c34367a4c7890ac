"""Session helpers: a tuned local/cluster session and checkpoint resolution."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every warehouse job relies on. Adaptive execution re-plans joins
#: from real shuffle sizes (broadcast conversion, partition coalescing, skew
#: splitting); dates have no time zone, so the session zone is pinned.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove reliable-checkpoint files once their data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tallyhouse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder the cluster configured.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). It must be a shared file system: lineage cuts in
    this library are reliable checkpoints that survive lost executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir")
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables.

    ``tallyhouse.warehouse.dir`` (a runtime setting) wins; otherwise the
    session's ``spark.sql.warehouse.dir`` is used, under ``tallyhouse/``.
    """
    root = spark.conf.get("tallyhouse.warehouse.dir", None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tallyhouse"
