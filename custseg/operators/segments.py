"""Segment tables: the current snapshot, names, previews and renumbering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custseg.functions.names import segment_name


def current_segments(snapshots: DataFrame) -> DataFrame:
    """Each customer's segment in the newest snapshot.

    The newest snapshot id is a scalar subquery, so the filter on it reaches
    the Parquet scan (and prunes partitions of a partitioned table).
    """
    newest = snapshots.select(F.max("snapshot_id")).scalar()
    return snapshots.where(F.col("snapshot_id") == newest).select(
        F.col("customer_id").cast("int").alias("CustomerID"),
        F.col("segment_id").cast("int").alias("SegmentID"),
    )


def segment_migration(snapshots: DataFrame) -> DataFrame:
    """Customers whose segment differs between the two newest snapshots.

    One row per customer present in both with different segments: the old and
    the new id and name. Fewer than two snapshots give no rows.
    """
    newest = snapshots.select(F.max("snapshot_id")).scalar()
    earlier = snapshots.where(F.col("snapshot_id") < newest)
    old = current_segments(earlier).toDF("CustomerID", "OldSegmentID")
    new = current_segments(snapshots).toDF("CustomerID", "NewSegmentID")
    return old.join(new, "CustomerID").where("OldSegmentID <> NewSegmentID").select(
        "CustomerID",
        "OldSegmentID",
        segment_name("OldSegmentID").alias("OldSegmentName"),
        "NewSegmentID",
        segment_name("NewSegmentID").alias("NewSegmentName"),
    )


def named_segments(segments: DataFrame) -> DataFrame:
    """CustomerID, SegmentID and the segment's dashboard label."""
    return segments.select(
        "CustomerID", "SegmentID", segment_name("SegmentID").alias("SegmentName")
    )


def preview_segments(segments: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest CustomerID."""
    return segments.select("CustomerID", "SegmentID").orderBy("CustomerID").limit(n)


def canonical_mapping(cluster_means: list) -> dict:
    """Map raw cluster ids so that the fixed segment names describe them.

    ``cluster_means`` holds ``(raw_id, mean_recency, mean_frequency,
    mean_monetary)`` per cluster. In turn, each from the clusters not yet
    renamed and with ties to the lowest raw id: highest mean spend becomes
    3 (High Value VIP), highest mean recency 0 (Churn Risk), highest mean
    frequency 1 (Loyal / Frequent), lowest mean recency 2 (New /
    Promising). Any further clusters become 4, 5, ... by ascending raw id.
    """
    left = sorted(cluster_means, key=lambda m: m[0])
    mapping = {}
    rules = [
        (3, lambda m: -m[3]),
        (0, lambda m: -m[1]),
        (1, lambda m: -m[2]),
        (2, lambda m: m[1]),
    ]
    for target, key in rules:
        if not left:
            break
        pick = min(left, key=lambda m: (key(m), m[0]))
        mapping[pick[0]] = target
        left.remove(pick)
    for extra, m in enumerate(left, start=4):
        mapping[m[0]] = extra
    return mapping


def cluster_means(profile: DataFrame, raw_segments: DataFrame) -> list:
    """Mean R, F, M per raw segment id over customers present in both."""
    joined = profile.join(raw_segments.select("CustomerID", "SegmentID"), "CustomerID")
    rows = joined.groupBy("SegmentID").agg(
        F.avg("Recency").alias("r"), F.avg("Frequency").alias("f"), F.avg("Monetary").alias("m")
    ).collect()
    return [(row["SegmentID"], row["r"], row["f"], row["m"]) for row in rows]


def renumber(segments: DataFrame, mapping: dict, raw_col: str = "SegmentID") -> DataFrame:
    """Replace raw ids by their canonical ids; keeps the raw id as RawSegmentID."""
    expr = None
    for raw, canon in sorted(mapping.items()):
        cond = F.col("RawSegmentID") == raw
        expr = F.when(cond, canon) if expr is None else expr.when(cond, canon)
    canonical = expr if expr is not None else F.lit(None)
    return segments.withColumnRenamed(raw_col, "RawSegmentID").withColumn(
        "SegmentID", canonical.cast("int")
    )


def canonical_segments(profile: DataFrame, raw_segments: DataFrame) -> DataFrame:
    """Renumber raw cluster ids by each cluster's RFM profile.

    One row per customer present in both inputs: CustomerID, RawSegmentID,
    SegmentID and SegmentName. Only the per-cluster means (one row per
    cluster) reach the driver.
    """
    mapping = canonical_mapping(cluster_means(profile, raw_segments))
    both = raw_segments.select("CustomerID", "SegmentID").join(
        profile.select("CustomerID"), "CustomerID"
    )
    return renumber(both, mapping).select(
        "CustomerID", "RawSegmentID", "SegmentID", segment_name("SegmentID").alias("SegmentName")
    )
