"""Data-quality profiles against their reference SQL."""

import pytest

from tallyhouse.plans import profiling
from tests.conftest import data_dir
from tests.oracle import assert_same

NAMES = ["duplicate_sales_lines", "raw_code_inventory", "invalid_sales_dates",
         "sales_amount_repairs", "future_birthdates", "unmapped_country_values",
         "gender_conflicts", "unmatched_erp_customers", "customer_source_coverage",
         "orphan_sales_by_reason", "column_null_profile"]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_profile_matches_reference_sql(spark, name, dataset):
    folder = data_dir(dataset)
    query = getattr(profiling, name)
    sql = getattr(profiling, name.upper() + "_SQL")
    assert_same(query(spark, folder), folder, sql)


def test_values_are_counted_without_the_other_columns(spark):
    """A row as wide as the feed for every distinct value takes several times the memory."""
    df = profiling.column_null_profile(spark, data_dir("odd"))
    assert "Expand" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_a_feed_without_rows_has_a_profile(spark):
    empty = spark.createDataFrame([], "id int, name string")
    assert sorted(map(tuple, profiling.null_profile(empty, "feed").collect())) == [
        ("feed", "id", 0, 0, 0, 0), ("feed", "name", 0, 0, 0, 0)]
