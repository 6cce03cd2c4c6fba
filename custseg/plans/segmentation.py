"""Feature scaling, clustering and segment-table reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from custseg.operators import features, kmeans, segment_counts, segments
from custseg.plans.profiling import RFM_PROFILE_SQL, rfm_profile
from custseg.sources.catalog import read_table, run_folder, written_once

# A saved model used to score customers: deviations of (Recency,
# Frequency, Monetary) and four centroids in scaled units.
SAVED_STDS = (100.0, 10.0, 20000.0)
SAVED_CENTROIDS = [
    (2.5, 0.1, 0.05),
    (0.3, 1.5, 0.4),
    (0.4, 0.2, 0.05),
    (0.3, 4.0, 5.0),
]


def stored_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM profile from one pass over the invoice lines, for repeated use."""
    return written_once(rfm_profile(spark, data_dir), "profile")


def rfm_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_vectors(rfm_profile(spark, data_dir))


def rfm_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.scaler_stats(rfm_profile(spark, data_dir))


def scaled_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = stored_profile(spark, data_dir)
    return features.scale_features(profile, features.fit_scaler(profile))


def kmeans_exact_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable integer k-means: one segment per profiled customer."""
    profile = stored_profile(spark, data_dir)
    return kmeans.exact_segments(profile, kmeans.fit_exact_kmeans(profile))


def kmeans_exact_centroids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Final centroids and member counts of the integer k-means.

    The fitted deviations and centroids are saved to ``model_path`` (by
    default a new folder under the shared folder) so the assignment can be
    reproduced later with :meth:`ExactKMeansModel.load`.
    """
    profile = stored_profile(spark, data_dir)
    model = kmeans.fit_exact_kmeans(profile)
    model.save(spark, model_path or f"{run_folder(spark, 'kmeans_exact_centroids')}/model")
    return kmeans.exact_centroids(spark, kmeans.exact_segments(profile, model), model)


def kmeans_mllib_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """MLlib k-means (k = 4, seed 1) on the std-scaled profile; raw ids."""
    profile = stored_profile(spark, data_dir)
    return kmeans.mllib_segments(profile, kmeans.fit_mllib_kmeans(profile))


def kmeans_mllib_centroids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Centroids and member counts of the MLlib k-means.

    The fitted pipeline, deviations included, is saved to ``model_path`` (by
    default a new folder under the shared folder) to score customers later.
    """
    profile = stored_profile(spark, data_dir)
    model = kmeans.fit_mllib_kmeans(profile)
    model.save(model_path or f"{run_folder(spark, 'kmeans_mllib_centroids')}/model")
    return kmeans.mllib_centroids(kmeans.mllib_segments(profile, model), model)


def compare_segment_counts(
    spark: SparkSession, data_dir: str, counts: Sequence[int] = segment_counts.SEGMENT_COUNTS
) -> DataFrame:
    """Cost and separation of k-means for each number of segments, to choose one."""
    return segment_counts.compare_counts(written_once(scaled_rfm_features(spark, data_dir), "scaled_features"), counts)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_migration(read_table(spark, data_dir, "segment_snapshots"))


def assign_to_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every profiled customer with the saved model above."""
    return kmeans.assign_to_centroids(rfm_profile(spark, data_dir), SAVED_STDS, SAVED_CENTROIDS)


def current_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.current_segments(read_table(spark, data_dir, "segment_snapshots"))


def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.named_segments(current_segments(spark, data_dir))


def segment_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return segments.preview_segments(current_segments(spark, data_dir), n)


def canonical_segments(
    spark: SparkSession, data_dir: str, snapshot_id: int | None = None
) -> DataFrame:
    """Renumber one published snapshot's ids by the clusters' RFM profiles.

    ``snapshot_id`` defaults to the newest snapshot.
    """
    snapshots = read_table(spark, data_dir, "segment_snapshots")
    if snapshot_id is not None:
        snapshots = snapshots.where(snapshots.snapshot_id == snapshot_id)
    raw = segments.current_segments(snapshots)
    return segments.canonical_segments(stored_profile(spark, data_dir), raw)


# DuckDB statements of the scaling and segment reports (test oracles).

SCALER_STATS_SQL = f"""
SELECT stddev_samp(Recency) AS StdRecency, stddev_samp(Frequency) AS StdFrequency,
       stddev_samp(Monetary) AS StdMonetary
FROM ({RFM_PROFILE_SQL})
"""

SCALED_FEATURES_SQL = f"""
SELECT CustomerID,
  CASE WHEN s.StdRecency > 0 THEN Recency / s.StdRecency ELSE 0 END AS ScaledRecency,
  CASE WHEN s.StdFrequency > 0 THEN Frequency / s.StdFrequency ELSE 0 END AS ScaledFrequency,
  CASE WHEN s.StdMonetary > 0 THEN Monetary / s.StdMonetary ELSE 0 END AS ScaledMonetary
FROM ({RFM_PROFILE_SQL}) p, ({SCALER_STATS_SQL}) s
"""

ASSIGN_TO_CENTROIDS_SQL = f"""
WITH pt AS (SELECT CustomerID, Recency / 100.0 AS r, Frequency / 10.0 AS f, Monetary / 20000.0 AS m
            FROM ({RFM_PROFILE_SQL})),
d AS (SELECT CustomerID, [
        (r - 2.5) ** 2 + (f - 0.1) ** 2 + (m - 0.05) ** 2,
        (r - 0.3) ** 2 + (f - 1.5) ** 2 + (m - 0.4) ** 2,
        (r - 0.4) ** 2 + (f - 0.2) ** 2 + (m - 0.05) ** 2,
        (r - 0.3) ** 2 + (f - 4.0) ** 2 + (m - 5.0) ** 2] AS ds FROM pt)
SELECT CustomerID, CAST(list_position(ds, list_min(ds)) - 1 AS INTEGER) AS SegmentID FROM d
"""

CURRENT_SEGMENTS_SQL = """
SELECT customer_id AS CustomerID, segment_id AS SegmentID FROM segment_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM segment_snapshots)
"""

SEGMENT_NAME_SQL = """
CASE SegmentID WHEN 0 THEN 'Churn Risk' WHEN 1 THEN 'Loyal / Frequent'
  WHEN 2 THEN 'New / Promising' WHEN 3 THEN 'High Value VIP' WHEN -1 THEN 'Unclassified'
  ELSE 'Unknown' END
"""

SEGMENT_NAMES_SQL = f"""
SELECT CustomerID, SegmentID, {SEGMENT_NAME_SQL} AS SegmentName FROM ({CURRENT_SEGMENTS_SQL})
"""

SEGMENT_MIGRATION_SQL = f"""
WITH s AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_id DESC) AS age FROM segment_snapshots),
named AS (SELECT customer_id, age, SegmentID, {SEGMENT_NAME_SQL} AS name
          FROM (SELECT customer_id, age, segment_id AS SegmentID FROM s WHERE age <= 2))
SELECT o.customer_id AS CustomerID, o.SegmentID AS OldSegmentID, o.name AS OldSegmentName,
       n.SegmentID AS NewSegmentID, n.name AS NewSegmentName
FROM named o JOIN named n ON o.customer_id = n.customer_id AND o.age = 2 AND n.age = 1
WHERE o.SegmentID <> n.SegmentID
"""

SEGMENT_PREVIEW_SQL = f"SELECT * FROM ({CURRENT_SEGMENTS_SQL}) ORDER BY CustomerID LIMIT 5"
