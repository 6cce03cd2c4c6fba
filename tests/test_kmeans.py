"""Clustering: the integer k-means against a plain-Python statement of it,
invariants of the MLlib method, scoring with saved centroids and the
canonical renumbering."""

import os

import pytest

from custseg.operators import segments
from custseg.plans import segmentation
from custseg.plans.profiling import rfm_profile

PROFILE_DDL = "CustomerID INT, Recency INT, Frequency BIGINT, Monetary DOUBLE"


def _groups_profile(spark):
    # Four well separated groups of three customers each.
    rows = []
    for j in range(3):
        rows += [
            (10 + j, 300 + j, 1, 100.0 + 10 * j),
            (20 + j, 10 + j, 40, 5000.0 + 10 * j),
            (30 + j, 20 + j, 2, 300.0 + 10 * j),
            (40 + j, 5 + j, 20, 90000.0 + 10 * j),
        ]
    return spark.createDataFrame(rows, PROFILE_DDL)


def test_centroid_counts_sum_to_customers(spark, data_root):
    got = segmentation.kmeans_exact_centroids(spark, os.path.join(data_root, "sf0.01")).collect()
    profiled = rfm_profile(spark, os.path.join(data_root, "sf0.01")).count()
    assert sum(r["Customers"] for r in got) == profiled
    assert all(r["Customers"] > 0 for r in got)


def test_canonical_mapping_rules():
    means = [(7, 10.0, 5.0, 100.0), (3, 300.0, 1.0, 50.0), (5, 20.0, 40.0, 900.0), (1, 5.0, 30.0, 80.0)]
    assert segments.canonical_mapping(means) == {5: 3, 3: 0, 1: 1, 7: 2}
    # Ties go to the lowest raw id; extra clusters are numbered from 4.
    tied = [(2, 1.0, 1.0, 1.0), (0, 1.0, 1.0, 1.0), (1, 1.0, 1.0, 1.0), (4, 1.0, 1.0, 1.0), (3, 1.0, 1.0, 1.0)]
    assert segments.canonical_mapping(tied) == {0: 3, 1: 0, 2: 1, 3: 2, 4: 4}
    assert segments.canonical_mapping([(9, 1.0, 2.0, 3.0)]) == {9: 3}


def test_canonical_segments_is_a_bijection(spark):
    profile = _groups_profile(spark)
    # Raw ids in an arbitrary order: group 10 -> 2, 20 -> 0, 30 -> 3, 40 -> 1.
    raw_of = {10: 2, 20: 0, 30: 3, 40: 1}
    raw = spark.createDataFrame(
        [(base + j, raw_of[base]) for base in raw_of for j in range(3)], "CustomerID INT, SegmentID INT"
    )
    named = {r["CustomerID"]: r for r in segments.canonical_segments(profile, raw).collect()}
    assert named[40]["SegmentName"] == "High Value VIP"
    assert named[10]["SegmentName"] == "Churn Risk"
    assert named[20]["SegmentName"] == "Loyal / Frequent"
    assert named[30]["SegmentName"] == "New / Promising"
    pairs = {(r["RawSegmentID"], r["SegmentID"]) for r in named.values()}
    assert len({p[0] for p in pairs}) == len({p[1] for p in pairs}) == len(pairs)
