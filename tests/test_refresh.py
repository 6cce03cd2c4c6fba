"""Exact spend, mergeable profiles, releases and the recurring refresh."""

import pytest
from pyspark.sql import functions as F

from custseg.operators import cleaning, rfm
from custseg.plans import jobs, refresh
from custseg.plans.cleaning import clean_invoice_lines
from custseg.sources.catalog import read_table
from custseg.sources.invoices import parse_invoice_text
from custseg.sources.releases import publish_release, read_release
from custseg.sources.tables import write_versions


def rows_of(df):
    return sorted(df.collect(), key=str)


def exports_of(spark, folder):
    """The export lines, dealt over three made-up files, with invoices that lie in several."""
    lines = parse_invoice_text(read_table(spark, folder, "invoice_text"), keep=["file_name"])
    return lines.withColumn("file_name", F.concat(F.lit("part-"), F.pmod(F.hash("StockCode"), F.lit(3))))


def test_profile_is_equal_to_the_bit_in_any_partitioning(spark, data_root):
    clean = clean_invoice_lines(spark, f"{data_root}/sf0.01")
    once = rows_of(rfm.rfm_profile(clean))
    assert once == rows_of(rfm.rfm_profile(clean.repartition(13, "Description")))
    assert once == rows_of(rfm.profile_of_totals(rfm.invoice_totals(clean.repartition(5, "StockCode"))))


def test_spend_beyond_decimals_is_kept(spark):
    # Made-up lines: amounts of usual size, and one that no decimal holds.
    lines = spark.createDataFrame([(1, 0.1), (1, 0.2), (2, 1e300), (2, 5.0)], "CustomerID int, TotalPrice double")
    assert [r["Monetary"] for r in rfm.customer_monetary(lines).orderBy("CustomerID").collect()] == [0.3, 1e300]


def test_merged_totals_count_an_invoice_once(spark, data_root):
    clean = clean_invoice_lines(spark, f"{data_root}/odd")
    # Lines of the same invoices fall into both halves.
    half = F.pmod(F.hash("StockCode"), F.lit(2)) == 0
    merged = rfm.merge_totals(rfm.invoice_totals(clean.where(half)), rfm.invoice_totals(clean.where(~half | half.isNull())))
    assert rows_of(rfm.profile_of_totals(merged)) == rows_of(rfm.rfm_profile(clean))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_equals_one_run_over_all_lines(spark, data_root, scratch, folder):
    folder = f"{data_root}/{folder}"
    exports = exports_of(spark, folder)
    history = clean_invoice_lines(spark, folder)
    columns = ["CustomerID", "InvoiceNo", "TotalPrice", "InvoiceDateTimestamp"]
    everything = rfm.rfm_profile(history.select(*columns).union(cleaning.clean_lines(exports).select(*columns)))
    expected = rows_of(everything.join(jobs.exact_named_segments(everything), "CustomerID"))

    refresh.keep_history(spark, history, scratch)
    names = [row[0] for row in exports.select("file_name").distinct().orderBy("file_name").collect()]
    assert len(names) > 1
    first = exports.where(F.col("file_name") == names[-1])
    for files in (first, exports, first):
        result = refresh.refresh_segments(spark, files, "again_profile", "again_segments", scratch)
    assert rows_of(result.drop("SegmentName")) == expected
    assert read_release(spark, scratch)[refresh.APPLIED].count() == len(names)


def test_failed_refresh_leaves_the_release_before_it(spark, data_root, scratch, monkeypatch):
    folder = f"{data_root}/sf0.001"
    exports = exports_of(spark, folder)
    refresh.keep_history(spark, clean_invoice_lines(spark, folder), scratch)
    one = exports.where(F.col("file_name") == exports.agg(F.min("file_name")).first()[0])
    before = rows_of(refresh.refresh_segments(spark, one, "kept_profile", "kept_segments", scratch))

    def fail(profile):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "exact_named_segments", fail)
        with pytest.raises(RuntimeError):
            refresh.refresh_segments(spark, exports, "kept_profile", "kept_segments", scratch)
    spent = sum(row["Monetary"] for row in before)
    assert sum(row["Monetary"] for row in spark.table("kept_profile").collect()) == spent
    after = refresh.refresh_segments(spark, exports, "kept_profile", "kept_segments", scratch)
    assert sum(row["Monetary"] for row in after.collect()) > spent


def test_release_shows_all_tables_of_one_version(spark, scratch):
    assert read_release(spark, scratch) == {}
    for version in (1, 2):
        outputs = {name: spark.range(version) for name in ("one", "other")}
        folders = write_versions(outputs, scratch)
        if version == 2:
            assert {df.count() for df in read_release(spark, scratch).values()} == {1}
        assert publish_release(spark, folders, scratch) == version
    assert {name: df.count() for name, df in read_release(spark, scratch).items()} == {"one": 2, "other": 2}
