"""Projection operators: renaming, current versions and schema conformance."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``mapping``'s source columns under their business names, in order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Keep open-ended versions (NULL end date)."""
    return df.filter(F.col(end).isNull())


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast, add (as typed NULLs), drop and order columns to match ``schema``."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])
