"""Values of the batch jobs and of reports that build on the profile."""

import pytest
from pyspark.sql import functions as F

from custseg.operators import cleaning, orders, rfm
from custseg.plans import jobs, segmentation
from custseg.plans.profiling import rfm_profile
from custseg.sources.catalog import read_table
from custseg.sources.invoices import parse_invoice_text


def by_customer(rows, *columns):
    return {row["CustomerID"]: tuple(row[c] for c in columns) for row in rows.collect()}


def best_mean(rows, column, pick):
    """The segment whose mean of a column is the largest or smallest."""
    means = {r["SegmentID"]: r["m"] for r in rows.groupBy("SegmentID").agg(F.avg(column).alias("m")).collect()}
    return pick(means, key=means.get)


@pytest.mark.parametrize("job", [jobs.batch_segmentation_job, jobs.batch_segmentation_exact])
def test_batch_job_publishes_profile_and_true_names(spark, data_root, job):
    folder = f"{data_root}/sf0.001"
    result = job(spark, folder)
    lines = cleaning.clean_lines(parse_invoice_text(read_table(spark, folder, "invoice_text")))
    got = by_customer(result, "Recency", "Frequency", "Monetary")
    expected = by_customer(rfm.rfm_profile(lines), "Recency", "Frequency", "Monetary")
    assert got.keys() == expected.keys()
    assert all(got[c] == pytest.approx(expected[c]) for c in expected)
    assert best_mean(result, "Monetary", max) == 3
    assert best_mean(result.where("SegmentID <> 3"), "Recency", max) == 0
    assert {r[0] for r in result.where("SegmentID = 3").select("SegmentName").distinct().collect()} == {"High Value VIP"}


def test_published_segments_are_the_exact_ones(spark, data_root):
    folder = f"{data_root}/sf0.001"
    published = by_customer(jobs.publish_segment_table(spark, folder), "SegmentID")
    assert published == by_customer(segmentation.kmeans_exact_segments(spark, folder), "SegmentID")


def test_feature_vectors_hold_the_profile_in_order(spark, data_root):
    folder = f"{data_root}/sf0.001"
    vectors = by_customer(segmentation.rfm_feature_vectors(spark, folder), "features")
    profile = by_customer(rfm_profile(spark, folder), "Recency", "Frequency", "Monetary")
    assert {c: pytest.approx(v) for c, v in profile.items()} == {c: tuple(v[0]) for c, v in vectors.items()}


def test_latest_orders_come_by_time_then_invoice(spark):
    # Made-up orders.
    rows = [
        (1, "10", 5.0, 0, "2011-12-10T08:00"),
        (2, "11", 5.0, 0, "2011-12-10T08:00:00"),
        (3, "12", None, 1, "2011-12-09T08:00"),
        (4, "12", 1.0, 1, "2011-12-09T08:00"),
        (5, "99", 9.0, 1, "yesterday"),
    ]
    enriched = spark.createDataFrame(rows, "CustomerID int, InvoiceNo string, TotalPrice double, SegmentID int, InvoiceDate string")
    assert [r["CustomerID"] for r in orders.latest_orders(enriched, 4).collect()] == [2, 1, 4, 3]


def test_ingest_with_no_rejected_line_gives_an_empty_quarantine(spark, scratch):
    # One made-up invoice line.
    line = spark.createDataFrame(
        [("1", "A", "cup", 2, "1/12/2010 8:26", 1.5, 7, "France")],
        "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, UnitPrice double, CustomerID int, Country string",
    )
    clean, count = jobs.ingest_invoices(spark, line, "one_clean", "one_rejected", scratch)
    assert count == 1 and clean.first()["TotalPrice"] == 3.0
    assert spark.table("one_rejected").count() == 0


def test_dashboard_is_served_from_the_published_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    summary = jobs.serve_published_tables(spark, folder, "served_answers").collect()
    published = spark.table("customer_exact_segments")
    sizes = {r["SegmentID"]: r["count"] for r in published.groupBy("SegmentID").count().collect()}
    assert [(r["SegmentID"], r["TotalCustomers"]) for r in summary] == sorted(sizes.items())
    answers = spark.table("served_answers")
    assert answers.count() == read_table(spark, folder, "lookup_requests").count()
    segments = by_customer(published, "SegmentID")
    assert all((r["SegmentID"],) == segments.get(r["CustomerID"], (-1,)) for r in answers.collect())


def test_mllib_centroids_are_nearest_to_their_members(spark, data_root):
    folder = f"{data_root}/sf0.001"
    centroids = {r["SegmentID"]: r for r in segmentation.kmeans_mllib_centroids(spark, folder).collect()}
    chosen = by_customer(segmentation.kmeans_mllib_segments(spark, folder), "SegmentID")
    points = by_customer(segmentation.scaled_rfm_features(spark, folder), "ScaledRecency", "ScaledFrequency", "ScaledMonetary")

    def distance(customer, segment):
        return sum((x - c) ** 2 for x, c in zip(points[customer], centroids[segment][1:4]))

    for customer, (segment,) in chosen.items():
        assert distance(customer, segment) <= min(distance(customer, s) for s in centroids) + 1e-9
    assert {s: r["Customers"] for s, r in centroids.items()} == {s: list(chosen.values()).count((s,)) for s in centroids}
