"""Reusable DataFrame operators of the warehouse.

Each operator is a function from DataFrames to a DataFrame, written with the
public DataFrame API so that Catalyst chooses the physical plan.
"""

from tallyhouse.operators.aggregates import (
    distinct_values, duplicate_keys, equal_groups, row_counts)
from tallyhouse.operators.history import close_intervals, latest_per_key
from tallyhouse.operators.joins import (
    checked_broadcast, enrich_left, find_orphans, lookup_keys, point_in_time_join)
from tallyhouse.operators.keys import surrogate_key
from tallyhouse.operators.projections import conform_schema, current_rows, project_rename

__all__ = [
    "checked_broadcast", "close_intervals", "conform_schema", "current_rows", "distinct_values", "duplicate_keys",
    "enrich_left", "equal_groups", "find_orphans", "latest_per_key", "lookup_keys",
    "point_in_time_join", "project_rename", "row_counts", "surrogate_key",
]
