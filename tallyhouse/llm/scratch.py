"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tallyhouse.session import checkpoint_dir


def shared_path(df: DataFrame, name: str) -> str:
    """A new, unused path for ``name`` under the session's checkpoint folder."""
    return f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, and the planner then
    knows the table's real size, so it broadcasts it only if it is small.
    """
    path = shared_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
