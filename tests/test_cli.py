"""The command line lists and runs queries."""

from tallyhouse.__main__ import main, query_catalog


def test_catalog_covers_the_plan_modules():
    names = set(query_catalog())
    assert {"fact_sales", "quality_report", "rfm_scores", "build_warehouse",
            "load_bronze_files", "customer_identity_clusters"} <= names
    assert "star_from_feeds" not in names


def test_query_command_writes_parquet(spark, tmp_path):
    from tests.conftest import data_dir
    out = str(tmp_path / "dim_products")
    assert main(["query", "dim_products", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
