"""Worked examples of the cleaning, profile and dashboard rules, and plan shape."""

import os
import re

from custseg.operators import cleaning, rfm, serving
from custseg.plans import dashboard, orders, profiling, segmentation
from custseg.schemas import INVOICE_SCHEMA

# Invented invoice lines; each exercises one rule.
LINES = [
    ("1001", "A1", "MUG", 2, "1/12/2011 8:26", 2.50, 1, "United Kingdom"),
    ("1001", "A2", "CAFÉ TIN", 1, "1/12/2011 8:26", 10.00, 1, "United Kingdom"),
    ("1002", "A1", "MUG, LARGE", 4, "9/12/2011 23:59", 2.50, 1, "United Kingdom"),
    ("C1003", "A1", "MUG", -4, "10/12/2011 9:00", 2.50, 1, "United Kingdom"),
    ("1004", "A3", "LAMP", 3, "10/11/2011 12:00", 20.00, 2, "France"),
    ("1004", "A3", "LAMP", 3, "10/11/2011 12:00", 20.00, 2, "France"),
    ("1005", "A4", "SAMPLE", 1, "5/12/2011 10:00", 0.00, 2, "France"),
    ("1006", "A1", "MUG", 5, "5/12/2011 10:00", 2.50, None, "Spain"),
    ("1007", "A1", "MUG", 1, "12/13/2011 10:00", 2.50, 3, "Spain"),
    (None, "A5", "BAG", 2, "10/12/2010 0:00", 4.00, 4, "Germany"),
    ("1008", "A5", "BAG", 1, "12/12/2011 7:05", 4.00, 5, "Germany"),
    ("1009", "A5", "BAG", None, "1/12/2011 7:05", 4.00, 5, "Germany"),
    ("1011", "A5", "BAG", 0, "1/12/2011 7:05", 4.00, 7, "Germany"),
    ("1012", "A5", "BAG", 1, "1/12/2011 7:05", float("nan"), 8, "Germany"),
    ("1013", "A5", "BAG", 1, " 1/12/2011 7:05", 4.00, 9, "Germany"),
    ("1014", "A5", "BAG", 1, "31/2/2011 7:05", 4.00, 9, "Germany"),
]


def test_profile_rules(spark):
    lines = spark.createDataFrame(LINES, INVOICE_SCHEMA)
    clean = cleaning.clean_lines(lines)
    assert clean.count() == 7
    got = {r["CustomerID"]: tuple(r)[1:] for r in rfm.rfm_profile(clean).collect()}
    # Return not netted; 23:59 the day before is one day; duplicate counted
    # twice in spend; all-NULL invoice numbers give frequency 0; a purchase
    # after the reference date gives negative recency.
    assert got == {1: (1, 2, 25.0), 2: (30, 1, 120.0), 4: (365, 0, 8.0), 5: (-2, 1, 4.0)}
    reasons = {r["InvoiceNo"]: r["Reason"] for r in cleaning.rejected_lines(lines).collect()}
    assert reasons == {
        "C1003": "quantity", "1005": "price", "1006": "customer", "1007": "date", "1009": "quantity",
        "1011": "quantity", "1012": "price", "1013": "date", "1014": "date",
    }


def test_summary_and_kpis(spark):
    profile = spark.createDataFrame(
        [(1, 1, 2, 25.0), (2, 30, 1, 120.0), (4, 365, 0, 8.0), (5, -2, 1, 4.0)],
        "CustomerID INT, Recency INT, Frequency BIGINT, Monetary DOUBLE",
    )
    segments = spark.createDataFrame([(1, 1), (2, 0), (4, 0), (5, 2)], "CustomerID INT, SegmentID INT")
    summary = serving.segment_summary(serving.segmented_profiles(profile, segments))
    assert [tuple(r) for r in summary.collect()] == [
        (0, 2, 197.5, 0.5, 64.0, "Churn Risk"),
        (1, 1, 1.0, 2.0, 25.0, "Loyal / Frequent"),
        (2, 1, -2.0, 1.0, 4.0, "New / Promising"),
    ]
    assert tuple(serving.platform_kpis(summary).first()) == (4, 39.25)
    shares = [r["Share"] for r in serving.segment_distribution(summary).collect()]
    assert abs(sum(shares) - 1) < 1e-12


def test_lifetime_value_is_rounded_twice(spark):
    profile = spark.createDataFrame(
        [(1, 1, 1, 1.00), (2, 1, 1, 1.01), (3, 1, 1, 1.00)],
        "CustomerID INT, Recency INT, Frequency BIGINT, Monetary DOUBLE",
    )
    segments = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "CustomerID INT, SegmentID INT")
    summary = serving.segment_summary(serving.segmented_profiles(profile, segments))
    assert serving.platform_kpis(summary).first()["AvgCLV"] == 1.01


def test_empty_summary_kpis(spark):
    empty = spark.createDataFrame([], "CustomerID INT, Recency INT, Frequency BIGINT, Monetary DOUBLE")
    segments = spark.createDataFrame([], "CustomerID INT, SegmentID INT")
    kpis = serving.platform_kpis(serving.segment_summary(serving.segmented_profiles(empty, segments)))
    assert tuple(kpis.first()) == (0, None)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_and_stay_in_the_jvm(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    profile_plan = _plan(profiling.rfm_profile(spark, data_dir))
    assert "PushedFilters: [IsNotNull(Quantity), IsNotNull(UnitPrice), GreaterThan(Quantity,0)" in profile_plan
    assert "ReadSchema: struct<InvoiceNo:string,Quantity:int,InvoiceDate:string,UnitPrice:double,CustomerID:int>" in profile_plan
    segments_plan = _plan(segmentation.current_segments(spark, data_dir))
    assert "EqualTo(snapshot_id,ScalarSubquery" in segments_plan
    lookup = dashboard.lookup_customer(spark, data_dir, 50505, 10.0)
    scan_filter = lookup._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"customer_id#\d+ = 50505", scan_filter)
    assert "BroadcastHashJoin" in _plan(lookup) or "SortMergeJoin" in _plan(lookup)
    for df in (
        profiling.rfm_profile(spark, data_dir),
        dashboard.segment_summary(spark, data_dir),
        dashboard.lookup_customers(spark, data_dir),
        orders.enrich_orders(spark, data_dir),
        orders.decode_order_messages(spark, data_dir),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
