"""Keeping customer profiles and segments up to date from new invoice exports.

What a run keeps for the next one is a partial profile per customer and invoice
(:func:`custseg.operators.rfm.invoice_totals`) and the names of the files
applied so far. They are published in one release with the profile and segment
tables, so a file is applied once even when a run fails and is repeated, and
the lines of earlier files are never read again.
"""

from pyspark.sql import DataFrame, SparkSession

from custseg.functions.names import segment_name
from custseg.operators import cleaning, rfm
from custseg.plans.cleaning import clean_invoice_lines
from custseg.plans.jobs import exact_named_segments
from custseg.schemas import REFERENCE_DATE
from custseg.sources.catalog import read_table, run_folder
from custseg.sources.invoices import parse_invoice_text
from custseg.sources.releases import publish_release, read_release, release_folders
from custseg.sources.tables import point_table, read_published, write_versions

#: What the next run needs, beside the tables that readers use.
TOTALS, APPLIED = "invoice_totals", "applied_files"


def keep_history(spark: SparkSession, clean: DataFrame, root: str) -> None:
    """Begin with the clean lines of a history, of which no file name is known."""
    nothing = spark.createDataFrame([], "file_name STRING")
    publish_release(spark, write_versions({TOTALS: rfm.invoice_totals(clean), APPLIED: nothing}, root), root)


def refresh_segments(
    spark: SparkSession,
    exports: DataFrame,
    profile_table: str,
    segment_table: str,
    root: str,
    reference_date: str = REFERENCE_DATE,
) -> DataFrame:
    """Fold export files into the kept profiles, segment anew and publish both tables.

    ``exports`` has the scanned lines of any number of files with their
    ``file_name``. Files applied before are left out; when no other is there,
    the current release stays. Needs :func:`keep_history` once, with or without
    lines. Returns profile and named segment per customer from the published
    tables.
    """
    kept = read_release(spark, root)
    fresh = exports.join(kept[APPLIED], "file_name", "left_anti")
    names = fresh.select("file_name").distinct()
    if profile_table not in kept or not names.isEmpty():
        totals = rfm.merge_totals(kept[TOTALS], rfm.invoice_totals(cleaning.clean_lines(fresh)))
        folders = write_versions({TOTALS: totals, APPLIED: kept[APPLIED].union(names)}, root)
        profile = rfm.profile_of_totals(spark.read.parquet(folders[TOTALS]), reference_date)
        folders |= write_versions({profile_table: profile}, root, {profile_table: "CustomerID"})
        segments = exact_named_segments(spark.read.parquet(folders[profile_table]))
        folders |= write_versions({segment_table: segments}, root, {segment_table: "CustomerID"})
        publish_release(spark, folders, root)
    # Also after a run that failed between its release and this step.
    current = release_folders(spark, root)
    for name in (profile_table, segment_table):
        point_table(spark, name, current[name])
    both = read_published(spark, profile_table).join(read_published(spark, segment_table), "CustomerID")
    return both.select("CustomerID", "Recency", "Frequency", "Monetary", "SegmentID", segment_name("SegmentID").alias("SegmentName"))


def refresh_segments_from_exports(
    spark: SparkSession,
    data_dir: str,
    profile_table: str = "refreshed_rfm_profile",
    segment_table: str = "refreshed_segments",
) -> DataFrame:
    """Fold the export files of ``invoice_text`` into the profiles of ``invoice_lines``."""
    root = run_folder(spark, "refresh_segments_from_exports")
    keep_history(spark, clean_invoice_lines(spark, data_dir), root)
    exports = parse_invoice_text(read_table(spark, data_dir, "invoice_text"), keep=["file_name"])
    return refresh_segments(spark, exports, profile_table, segment_table, root)
