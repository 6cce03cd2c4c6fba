"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from custseg.sources.catalog import run_folder


def stored(rows: DataFrame, name: str, options: dict | None = None) -> DataFrame:
    """The same rows, computed once and read back from a table.

    A lost executor then costs only the tasks it was running, and what is
    computed from the table more than once is not computed anew. ``options`` are
    those of the Parquet writer.
    """
    path = run_folder(rows.sparkSession, name)
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
