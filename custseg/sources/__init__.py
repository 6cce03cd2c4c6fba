"""Reading exports and messages; publishing result tables."""

from custseg.sources.catalog import file_glob, read_table, shared_dir
from custseg.sources.invoices import parse_invoice_text, read_invoice_files, type_invoice_fields
from custseg.sources.tables import publish_snapshot, publish_tables, read_published

__all__ = [
    "file_glob",
    "parse_invoice_text",
    "publish_snapshot",
    "publish_tables",
    "read_invoice_files",
    "read_published",
    "read_table",
    "shared_dir",
    "type_invoice_fields",
]
