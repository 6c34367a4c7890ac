"""Analytics marts against their reference SQL."""

import re

import pytest

from tallyhouse.plans import customers, marts, silver
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "sales_by_month_category": (marts.sales_by_month_category,
                                marts.SALES_BY_MONTH_CATEGORY_SQL),
    "sales_by_country_year": (marts.sales_by_country_year, marts.SALES_BY_COUNTRY_YEAR_SQL),
    "top_products_per_category": (marts.top_products_per_category,
                                  marts.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "customer_order_summary": (marts.customer_order_summary,
                               marts.CUSTOMER_ORDER_SUMMARY_SQL),
    "order_headers": (marts.order_headers, marts.ORDER_HEADERS_SQL),
    "shipping_lag_by_month": (marts.shipping_lag_by_month, marts.SHIPPING_LAG_BY_MONTH_SQL),
    "late_shipments": (marts.late_shipments, marts.LATE_SHIPMENTS_SQL),
    "sales_by_age_band": (marts.sales_by_age_band, marts.SALES_BY_AGE_BAND_SQL),
    "rfm_scores": (marts.rfm_scores, marts.RFM_SCORES_SQL),
    "cohort_retention": (marts.cohort_retention, marts.COHORT_RETENTION_SQL),
    "repeat_purchase_rate": (marts.repeat_purchase_rate, marts.REPEAT_PURCHASE_RATE_SQL),
    "product_copurchase_pairs": (marts.product_copurchase_pairs,
                                 marts.PRODUCT_COPURCHASE_PAIRS_SQL),
    "customer_cumulative_revenue": (marts.customer_cumulative_revenue,
                                    marts.CUSTOMER_CUMULATIVE_REVENUE_SQL),
    "category_yoy_growth": (marts.category_yoy_growth, marts.CATEGORY_YOY_GROWTH_SQL),
    "product_margin": (marts.product_margin, marts.PRODUCT_MARGIN_SQL),
    "fact_sales_point_in_time": (marts.fact_sales_point_in_time,
                                 marts.FACT_SALES_POINT_IN_TIME_SQL),
    "date_dimension": (marts.date_dimension, marts.DATE_DIMENSION_SQL),
    "sales_by_product_line_month": (marts.sales_by_product_line_month,
                                    marts.SALES_BY_PRODUCT_LINE_MONTH_SQL),
    "fact_sales_customer_point_in_time": (marts.fact_sales_customer_point_in_time,
                                          customers.FACT_SALES_CUSTOMER_POINT_IN_TIME_SQL),
    "product_history_scd2": (silver.product_history_scd2, silver.PRODUCT_HISTORY_SCD2_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_mart_matches_reference_sql(spark, name, dataset):
    query, sql = CASES[name]
    folder = data_dir(dataset)
    assert_same(query(spark, folder), folder, sql)


@pytest.mark.parametrize("query", [
    marts.sales_by_month_category, marts.customer_order_summary, marts.rfm_scores,
    marts.repeat_purchase_rate], ids=lambda q: q.__name__)
def test_lines_are_dealt_out_by_order_before_orders_are_counted(spark, monkeypatch, query):
    """Else a task keeps every order of its file split in memory."""
    monkeypatch.setattr(marts, "equal_groups", lambda rows, value, tie, groups, name:
                        rows.withColumn(name, value))
    plan = query(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[.*order_number", plan)
