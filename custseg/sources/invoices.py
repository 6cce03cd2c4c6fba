"""Invoice exports: CSV files, or CSV lines already loaded into a table.

Both readers apply the export's fixed eight-column layout by position and
never infer a schema. A field that is not a literal of its column's type
becomes NULL and the line is kept: integers are an optional sign and
digits within 32 bits (``12.0`` and ``two`` are NULL), doubles are plain
decimal numbers (``1,25`` and ``nan`` are NULL). Missing trailing fields
are NULL, extra fields are ignored, empty fields are NULL, and text keeps
its case, accents and white space.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.functions.numbers import strict_double, strict_int
from custseg.schemas import INVOICE_COLUMNS, INVOICE_TEXT_SCHEMA

# Quotes are doubled inside quoted fields, so the escape is the quote itself.
CSV_DEFAULTS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_TEXT_DDL = ", ".join(f"{name} STRING" for name in INVOICE_COLUMNS)


def type_invoice_fields(text_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Give the eight text columns of an export their types, strictly; ``keep`` names other columns to carry along."""
    return text_rows.select(
        *keep,
        F.col("InvoiceNo"),
        F.col("StockCode"),
        F.col("Description"),
        strict_int("Quantity").alias("Quantity"),
        F.col("InvoiceDate"),
        strict_double("UnitPrice").alias("UnitPrice"),
        strict_int("CustomerID").alias("CustomerID"),
        F.col("Country"),
    )


def read_invoice_files(
    spark: SparkSession,
    paths,
    encoding: str = "ISO-8859-1",
    header: bool = True,
    **options,
) -> DataFrame:
    """Read invoice CSV export files (a path, glob or list of them)."""
    reader = (
        spark.read.schema(INVOICE_TEXT_SCHEMA)
        .options(**CSV_DEFAULTS)
        .option("header", header)
        .option("encoding", encoding)
        .options(**options)
    )
    return type_invoice_fields(reader.csv(paths))


def parse_invoice_text(
    lines: DataFrame,
    line_col: str = "line",
    line_no_col: str = "line_no",
    header: bool = True,
    keep: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Parse export files held as one row per text line.

    ``lines`` has the text of each line (without its line break) and its
    1-based number within its file. Line 1 is the header when ``header`` is
    set; empty lines give no row; a repeated header further down gives a row
    like any other line. ``keep`` names columns of ``lines`` to carry along,
    such as the file's name.
    """
    rows = lines
    if header:
        rows = rows.where(F.col(line_no_col) > 1)
    rows = rows.where(F.col(line_col) != "")
    csv_options = {**CSV_DEFAULTS, **{k: str(v) for k, v in options.items()}}
    parsed = rows.select(*keep, F.from_csv(F.col(line_col), _TEXT_DDL, csv_options).alias("r"))
    return type_invoice_fields(parsed.select(*keep, "r.*"), keep)
