"""Reports on the invoice lines: reading, validation and cleaning."""

from pyspark.sql import DataFrame, SparkSession

from custseg.operators import cleaning
from custseg.sources.catalog import read_table, tables_root
from custseg.sources.invoices import parse_invoice_text
from custseg.sources.tables import publish_tables, read_published


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def invoice_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw CSV exports held line by line in ``invoice_text``."""
    return parse_invoice_text(read_table(spark, data_dir, "invoice_text"))


def valid_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_lines(invoice_lines(spark, data_dir))


def invoice_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_total_price(invoice_lines(spark, data_dir))


def parse_invoice_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_invoice_time(invoice_lines(spark, data_dir))


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(invoice_lines(spark, data_dir))


def invoice_line_rejects(
    spark: SparkSession, data_dir: str, table: str = "invoice_line_rejects"
) -> DataFrame:
    """Publish the dropped lines with their reason as a quarantine table and read it back."""
    rejects = cleaning.rejected_lines(invoice_lines(spark, data_dir))
    publish_tables(spark, {table: rejects}, tables_root(spark))
    return read_published(spark, table)


def clean_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_count(clean_invoice_lines(spark, data_dir))


# DuckDB statements of the same reports, over views named like the tables.
# They state the expected result independently of Spark and serve as test
# oracles.

VALID_LINES_SQL = """
SELECT * FROM invoice_lines
WHERE Quantity > 0 AND UnitPrice > 0 AND isfinite(UnitPrice) AND CustomerID IS NOT NULL
"""

LINE_TOTALS_SQL = """
SELECT *, Quantity * UnitPrice AS TotalPrice FROM invoice_lines
"""

# Day-first d/M/yyyy H:mm, the whole text, a real date and time.
INVOICE_TIME_SQL = r"""
CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
     THEN try_strptime(InvoiceDate, '%d/%m/%Y %H:%M') END
"""

PARSED_TIMES_SQL = f"""
SELECT * FROM (SELECT *, {INVOICE_TIME_SQL} AS InvoiceDateTimestamp FROM invoice_lines)
WHERE InvoiceDateTimestamp IS NOT NULL
"""

CLEAN_LINES_SQL = f"""
SELECT * FROM (
  SELECT *, Quantity * UnitPrice AS TotalPrice, {INVOICE_TIME_SQL} AS InvoiceDateTimestamp
  FROM invoice_lines
  WHERE Quantity > 0 AND UnitPrice > 0 AND isfinite(UnitPrice) AND CustomerID IS NOT NULL)
WHERE InvoiceDateTimestamp IS NOT NULL
"""

REJECTED_LINES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN Quantity IS NULL OR Quantity <= 0 THEN 'quantity'
    WHEN UnitPrice IS NULL OR NOT (UnitPrice > 0 AND isfinite(UnitPrice)) THEN 'price'
    WHEN CustomerID IS NULL THEN 'customer'
    WHEN ({INVOICE_TIME_SQL}) IS NULL THEN 'date' END AS Reason
  FROM invoice_lines)
WHERE Reason IS NOT NULL
"""

CLEAN_LINE_COUNT_SQL = f"SELECT count(*) AS lines FROM ({CLEAN_LINES_SQL})"
