"""Cleaning invoice lines before profiling.

A line is clean when its quantity is positive, its unit price positive and
finite, it names a customer, and its time parses. Returns are recognised
only by a negative quantity, so they are dropped rather than netted
against the purchase. Repeated lines are all kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custseg.functions.times import invoice_time
from custseg.schemas import INVOICE_COLUMNS, INVOICE_TIME_FORMAT

# Reasons a line fails cleaning, in the order they are checked.
REJECT_REASONS = ("quantity", "price", "customer", "date")


def _finite_positive(c: Column) -> Column:
    # NaN compares greater than every number in Spark, so test it apart.
    return (c > 0) & ~F.isnan(c) & (c != float("inf"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines with Quantity > 0, a positive finite UnitPrice and a CustomerID."""
    return lines.where(
        (F.col("Quantity") > 0)
        & _finite_positive(F.col("UnitPrice"))
        & F.col("CustomerID").isNotNull()
    )


def with_total_price(df: DataFrame) -> DataFrame:
    """Add TotalPrice = Quantity x UnitPrice, unrounded."""
    return df.withColumn("TotalPrice", F.col("Quantity") * F.col("UnitPrice"))


def with_invoice_time(df: DataFrame, fmt: str = INVOICE_TIME_FORMAT) -> DataFrame:
    """Add InvoiceDateTimestamp parsed from InvoiceDate; drop lines that fail."""
    return df.withColumn("InvoiceDateTimestamp", invoice_time("InvoiceDate", fmt)).where(
        F.col("InvoiceDateTimestamp").isNotNull()
    )


def clean_lines(lines: DataFrame, fmt: str = INVOICE_TIME_FORMAT) -> DataFrame:
    """Valid lines with their total and parsed time (the profile's input)."""
    return with_invoice_time(with_total_price(valid_lines(lines)), fmt)


def reject_reason(fmt: str = INVOICE_TIME_FORMAT) -> Column:
    """The first cleaning check a line fails, or NULL for a clean line."""
    return (
        F.when(F.col("Quantity").isNull() | (F.col("Quantity") <= 0), "quantity")
        .when(F.col("UnitPrice").isNull() | ~_finite_positive(F.col("UnitPrice")), "price")
        .when(F.col("CustomerID").isNull(), "customer")
        .when(invoice_time("InvoiceDate", fmt).isNull(), "date")
    )


def rejected_lines(lines: DataFrame, fmt: str = INVOICE_TIME_FORMAT) -> DataFrame:
    """Lines that cleaning drops, with the Reason they fail first."""
    return (
        lines.select(*INVOICE_COLUMNS, reject_reason(fmt).alias("Reason"))
        .where(F.col("Reason").isNotNull())
    )


def classify_lines(lines: DataFrame, fmt: str = INVOICE_TIME_FORMAT) -> DataFrame:
    """Every line with Reason (NULL when clean), TotalPrice and parsed time.

    One pass that both the clean table and the quarantine can be cut from.
    """
    return lines.select(
        *INVOICE_COLUMNS,
        (F.col("Quantity") * F.col("UnitPrice")).alias("TotalPrice"),
        invoice_time("InvoiceDate", fmt).alias("InvoiceDateTimestamp"),
        reject_reason(fmt).alias("Reason"),
    )


def clean_count(clean: DataFrame) -> DataFrame:
    """One row: the number of clean lines."""
    return clean.agg(F.count(F.lit(1)).alias("lines"))
