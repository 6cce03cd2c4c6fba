"""Reports against independent DuckDB statements of the same result."""

import os

import pytest

from custseg.plans import cleaning, dashboard, orders, profiling, segmentation
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (cleaning.valid_invoice_lines, cleaning.VALID_LINES_SQL),
    (cleaning.invoice_line_totals, cleaning.LINE_TOTALS_SQL),
    (cleaning.parse_invoice_times, cleaning.PARSED_TIMES_SQL),
    (cleaning.clean_invoice_lines, cleaning.CLEAN_LINES_SQL),
    (cleaning.invoice_line_rejects, cleaning.REJECTED_LINES_SQL),
    (cleaning.clean_line_count, cleaning.CLEAN_LINE_COUNT_SQL),
    (profiling.customer_recency, profiling.CUSTOMER_RECENCY_SQL),
    (profiling.customer_frequency, profiling.CUSTOMER_FREQUENCY_SQL),
    (profiling.customer_monetary, profiling.CUSTOMER_MONETARY_SQL),
    (profiling.rfm_profile, profiling.RFM_PROFILE_SQL),
    (segmentation.rfm_scaler_stats, segmentation.SCALER_STATS_SQL),
    (segmentation.scaled_rfm_features, segmentation.SCALED_FEATURES_SQL),
    (segmentation.assign_to_centroids, segmentation.ASSIGN_TO_CENTROIDS_SQL),
    (segmentation.current_segments, segmentation.CURRENT_SEGMENTS_SQL),
    (segmentation.segment_migration, segmentation.SEGMENT_MIGRATION_SQL),
    (segmentation.segment_names, segmentation.SEGMENT_NAMES_SQL),
    (dashboard.segmented_profiles, dashboard.SEGMENTED_PROFILES_SQL),
    (dashboard.platform_kpis, dashboard.PLATFORM_KPIS_SQL),
    (dashboard.segment_distribution, dashboard.SEGMENT_DISTRIBUTION_SQL),
    (dashboard.lookup_customer, dashboard.LOOKUP_DEFAULT_CUSTOMER_SQL),
    (dashboard.lookup_customers, dashboard.LOOKUP_CUSTOMERS_SQL),
    (orders.decode_order_messages, orders.DECODE_ORDERS_SQL),
    (orders.identified_orders, orders.IDENTIFIED_ORDERS_SQL),
    (orders.enrich_orders, orders.ENRICH_ORDERS_SQL),
    (orders.enrich_orders_left, orders.ENRICH_ORDERS_LEFT_SQL),
]

ORDERED = [
    (profiling.top_customers, profiling.TOP_CUSTOMERS_SQL),
    (segmentation.segment_preview, segmentation.SEGMENT_PREVIEW_SQL),
    (dashboard.segment_summary, dashboard.SEGMENT_SUMMARY_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, report, sql):
    data_dir = os.path.join(data_root, folder)
    got = report(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, sql)
    assert got.columns == columns
    assert_same_rows(got.collect(), expected)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("report,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_report_matches_sql(spark, data_root, folder, report, sql):
    data_dir = os.path.join(data_root, folder)
    got = report(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, sql)
    assert got.columns == columns
    assert_same_rows(got.collect(), expected, ordered=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_rejects_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = orders.order_message_rejects(spark, data_dir)
    _, expected = duckdb_rows(data_dir, orders.ORDER_REJECTS_SQL)
    assert_same_rows(got.collect(), expected)
