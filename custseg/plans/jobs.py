"""Batch jobs that publish tables: ingest, segmentation and dashboard refresh.

Every job computes all of its outputs before it replaces any table, and
replaces tables by pointing them at freshly written versions (see
:mod:`custseg.sources.tables`), so a failure leaves the previous tables
readable and a running stream keeps its snapshot.
"""

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.functions.names import segment_name
from custseg.operators import cleaning, kmeans, rfm, segments, serving
from custseg.plans.profiling import rfm_profile
from custseg.plans.dashboard import segmented_profiles
from custseg.plans.segmentation import stored_profile
from custseg.schemas import INVOICE_COLUMNS, K_SEGMENTS, KMEANS_SEED, REFERENCE_DATE
from custseg.sources.catalog import read_table, tables_root
from custseg.sources.invoices import parse_invoice_text
from custseg.sources.tables import publish_parts, publish_snapshot, publish_tables, read_published

log = logging.getLogger("custseg")

CLEAN_COLUMNS = INVOICE_COLUMNS + ["TotalPrice", "InvoiceDateTimestamp"]


# ---------------------------------------------------------------- ingest


def ingest_invoices(
    spark: SparkSession,
    scanned: DataFrame,
    clean_table: str,
    quarantine_table: str,
    root: str,
) -> tuple[DataFrame, int]:
    """Validate scanned invoice rows; publish clean lines and a quarantine.

    Each row is classified and written once, clean and rejected lines to
    folders of their own. Returns the published clean table and its row count.
    """
    classified = cleaning.classify_lines(scanned).withColumn("Rejected", F.col("Reason").isNotNull().cast("int"))
    outputs = {clean_table: (0, CLEAN_COLUMNS), quarantine_table: (1, [*INVOICE_COLUMNS, "Reason"])}
    publish_parts(spark, classified, "Rejected", outputs, root)
    published = read_published(spark, clean_table)
    count = published.count()
    log.info("ingested %d clean invoice lines into %s", count, clean_table)
    return published, count


def ingest_invoice_files(
    spark: SparkSession,
    data_dir: str,
    clean_table: str = "invoice_lines_clean",
    quarantine_table: str = "invoice_lines_quarantine",
) -> DataFrame:
    """Ingest the exports held line by line in ``invoice_text``."""
    scanned = parse_invoice_text(read_table(spark, data_dir, "invoice_text"))
    clean, _ = ingest_invoices(spark, scanned, clean_table, quarantine_table, tables_root(spark))
    return clean


# ---------------------------------------------------------------- segmentation


def run_segmentation(
    spark: SparkSession,
    scanned: DataFrame,
    profile_table: str,
    segment_table: str,
    root: str,
    model_path: str,
    method: str = "mllib",
    reference_date: str = REFERENCE_DATE,
    k: int = K_SEGMENTS,
    seed: int = KMEANS_SEED,
) -> DataFrame:
    """Clean, profile, cluster, name and publish.

    ``method`` is ``mllib`` (MLlib k-means with ``seed``) or ``exact``
    (the repeatable integer k-means). Raw cluster ids are renumbered so
    the fixed segment names describe the clusters. The profile is cached
    once and released at the end. Returns profile and named segment per
    customer, read back from the two published tables.
    """
    profile = rfm.rfm_profile(cleaning.clean_lines(scanned), reference_date)
    profile = profile.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if profile.isEmpty():
            raise kmeans.EmptyProfileError(
                "the RFM profile is empty: no customer has a clean invoice line"
            )
        if method == "exact":
            model = kmeans.fit_exact_kmeans(profile, k)
            model.save(spark, model_path)
            raw = kmeans.exact_segments(profile, model).select("CustomerID", "SegmentID")
        elif method == "mllib":
            model = kmeans.fit_mllib_kmeans(profile, k, seed)
            model.write().overwrite().save(model_path)
            raw = kmeans.mllib_segments(profile, model)
        else:
            raise ValueError(f"method must be 'mllib' or 'exact', not {method!r}")
        mapping = segments.canonical_mapping(segments.cluster_means(profile, raw))
        named = segments.renumber(raw, mapping).select("CustomerID", "SegmentID")
        publish_tables(
            spark,
            {profile_table: profile, segment_table: named},
            root,
            sort_by={profile_table: "CustomerID", segment_table: "CustomerID"},
        )
    finally:
        profile.unpersist()
    return (
        read_published(spark, profile_table)
        .join(read_published(spark, segment_table), "CustomerID")
        .select(
            "CustomerID",
            "Recency",
            "Frequency",
            "Monetary",
            "SegmentID",
            segment_name("SegmentID").alias("SegmentName"),
        )
    )


def _segmentation(spark: SparkSession, data_dir: str, method: str, prefix: str) -> DataFrame:
    root = tables_root(spark)
    return run_segmentation(
        spark,
        parse_invoice_text(read_table(spark, data_dir, "invoice_text")),
        profile_table=f"{prefix}_rfm_profile",
        segment_table=f"{prefix}_segments",
        root=root,
        model_path=f"{root}/{prefix}_model",
        method=method,
    )


def batch_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job with MLlib k-means (k = 4, seed 1) over the exports."""
    return _segmentation(spark, data_dir, "mllib", "customer")


def batch_segmentation_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job with the repeatable integer k-means over the exports."""
    return _segmentation(spark, data_dir, "exact", "customer_exact")


# ---------------------------------------------------------------- publishing


def publish_rfm_table(spark: SparkSession, data_dir: str, table: str = "rfm_profile") -> DataFrame:
    """Publish the RFM profile of ``invoice_lines`` and read it back."""
    publish_tables(
        spark, {table: rfm_profile(spark, data_dir)}, tables_root(spark), {table: "CustomerID"}
    )
    return read_published(spark, table)


def publish_segment_table(
    spark: SparkSession, data_dir: str, table: str = "customer_segments"
) -> DataFrame:
    """Publish the integer k-means segments and read them back."""
    profile = stored_profile(spark, data_dir)
    model = kmeans.fit_exact_kmeans(profile)
    segs = kmeans.exact_segments(profile, model).select("CustomerID", "SegmentID")
    publish_tables(spark, {table: segs}, tables_root(spark), {table: "CustomerID"})
    return read_published(spark, table)


def snapshot_rows(named: DataFrame, snapshot_id: int) -> DataFrame:
    """Segment rows (CustomerID, SegmentID) as rows of a snapshot."""
    return named.select(
        F.lit(snapshot_id).cast("long").alias("snapshot_id"),
        F.col("CustomerID").cast("int").alias("customer_id"),
        F.col("SegmentID").cast("int").alias("segment_id"),
        F.current_timestamp().alias("published_at"),
    )


def fit_named_kmeans(profile: DataFrame) -> kmeans.ExactKMeansModel:
    """The integer k-means with the ids that make the fixed segment names true of its clusters."""
    model = kmeans.fit_exact_kmeans(profile)
    model.canonical = segments.canonical_mapping(segments.cluster_means(profile, kmeans.exact_segments(profile, model)))
    return model


def score_segments(profile: DataFrame, model: kmeans.ExactKMeansModel) -> DataFrame:
    """CustomerID and SegmentID by a model of :func:`fit_named_kmeans`."""
    return segments.renumber(kmeans.exact_segments(profile, model), model.canonical).select("CustomerID", "SegmentID")


def exact_named_segments(profile: DataFrame) -> DataFrame:
    """Integer k-means segments renumbered by the clusters' RFM profiles."""
    return score_segments(profile, fit_named_kmeans(profile))


def append_segment_snapshot(
    spark: SparkSession,
    profile: DataFrame,
    table: str,
    snapshot_id: int,
) -> DataFrame:
    """Publish a new snapshot of the versioned segment table ``table``.

    The snapshot with ``snapshot_id`` is replaced as a whole (never
    duplicated); other snapshots are untouched. Returns the whole table.
    """
    profile = profile.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_snapshot(spark, table, snapshot_rows(exact_named_segments(profile), snapshot_id))
    finally:
        profile.unpersist()
    return read_published(spark, table).select(
        "snapshot_id", "customer_id", "segment_id", "published_at"
    )


# ---------------------------------------------------------------- dashboard


def refresh_dashboard(
    spark: SparkSession,
    segmented: DataFrame,
    root: str,
    summary_table: str = "segment_summary",
    kpi_table: str = "platform_kpis",
    distribution_table: str = "segment_distribution",
) -> DataFrame:
    """Publish the summary, the KPI row and the chart data together.

    The summary (one row per segment) is cached so the three outputs come
    from one pass over the profiles.
    """
    summary = serving.segment_summary(segmented).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_tables(
            spark,
            {
                summary_table: summary,
                kpi_table: serving.platform_kpis(summary),
                distribution_table: serving.segment_distribution(summary),
            },
            root,
        )
    finally:
        summary.unpersist()
    return read_published(spark, summary_table).orderBy("SegmentID")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard tables from invoice lines and the newest segments."""
    return refresh_dashboard(spark, segmented_profiles(spark, data_dir), tables_root(spark))


def serve_tables(
    spark: SparkSession,
    profile_table: str,
    segment_table: str,
    requests: DataFrame,
    answer_table: str,
    root: str,
) -> DataFrame:
    """Answer the dashboard from published tables, without the invoice lines.

    Publishes one answer per lookup request as ``answer_table`` and returns
    the segment summary.
    """
    published = read_published(spark, segment_table)
    publish_tables(spark, {answer_table: serving.lookup_customers(requests, published)}, root)
    return serving.segment_summary(serving.segmented_profiles(read_published(spark, profile_table), published))


def serve_published_tables(spark: SparkSession, data_dir: str, answer_table: str = "lookup_answers") -> DataFrame:
    """Publish the exact segmentation of the exports and answer the dashboard from its tables."""
    batch_segmentation_exact(spark, data_dir)
    return serve_tables(
        spark,
        "customer_exact_rfm_profile",
        "customer_exact_segments",
        read_table(spark, data_dir, "lookup_requests"),
        answer_table,
        tables_root(spark),
    )
