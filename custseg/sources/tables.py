"""Publishing result tables so that readers never see a half-written table.

``publish_tables`` writes every result to a new version folder first and
only then points the catalog tables at the new folders. A failed write
raises before any table changes, and readers that still hold the previous
folder (such as a running stream) can keep reading it. Old versions are
left in place; retention is the operator's choice.

``publish_snapshot`` keeps a table partitioned by snapshot id and swaps in
one snapshot at a time with a dynamic partition overwrite, so other
snapshots are untouched and a rerun replaces rather than duplicates. While
an existing snapshot is replaced, readers may briefly find it missing.
"""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def _version_tag() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def _folder_name(table: str) -> str:
    return table.replace("`", "").replace(".", "__")


def publish_tables(
    spark: SparkSession,
    outputs: dict[str, DataFrame],
    root: str,
    sort_by: dict[str, str] | None = None,
) -> dict[str, str]:
    """Write each DataFrame as a new Parquet version, then repoint its table.

    ``outputs`` maps catalog table names to their new rows. ``sort_by``
    optionally names a column per table to sort rows by within each file,
    so point lookups skip row groups. Returns the folder of each version.
    """
    folders = write_versions(outputs, root, sort_by)
    for name, folder in folders.items():
        point_table(spark, name, folder)
    return folders


def write_versions(outputs: dict[str, DataFrame], root: str, sort_by: dict[str, str] | None = None) -> dict[str, str]:
    """Write each DataFrame to a new version folder of its table; returns the folders."""
    sort_by = sort_by or {}
    tag = _version_tag()
    folders = {}
    for name, df in outputs.items():
        folder = f"{root.rstrip('/')}/{_folder_name(name)}/{tag}"
        if name in sort_by:
            df = df.sortWithinPartitions(sort_by[name])
        df.write.mode("errorifexists").parquet(folder)
        folders[name] = folder
    return folders


def publish_parts(
    spark: SparkSession,
    rows: DataFrame,
    part: str,
    outputs: dict[str, tuple[int, list[str]]],
    root: str,
) -> None:
    """Write ``rows`` once, split by the column ``part``, and point a table at each folder.

    ``outputs`` maps catalog table names to a value of ``part`` and the
    columns the table shows. A value without rows gives an empty table.
    """
    folder = f"{root.rstrip('/')}/{_folder_name('-'.join(outputs))}/{_version_tag()}"
    rows.write.mode("errorifexists").partitionBy(part).parquet(folder)
    for name, (value, columns) in outputs.items():
        schema = StructType([StructField(f.name, f.dataType) for f in rows.select(*columns).schema])
        point_table(spark, name, f"{folder}/{part}={value}", schema)


def point_table(spark: SparkSession, name: str, folder: str, schema: StructType | None = None) -> None:
    """Make the catalog table ``name`` show a version folder."""
    location = _quote_path(folder)
    new_schema = schema or spark.read.parquet(folder).schema
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == new_schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {name}")
            return
        # A changed layout cannot be swapped in place.
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'")


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a published table."""
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


SNAPSHOT_COLUMNS = ["snapshot_id", "customer_id", "segment_id", "published_at"]


def create_snapshot_table(spark: SparkSession, name: str, root: str) -> None:
    """Create the versioned segment table, partitioned by snapshot id."""
    folder = _quote_path(f"{root.rstrip('/')}/{_folder_name(name)}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} "
        "(customer_id INT, segment_id INT, published_at TIMESTAMP, snapshot_id BIGINT) "
        f"USING parquet PARTITIONED BY (snapshot_id) LOCATION '{folder}'"
    )


def publish_snapshot(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Replace, as a whole, each snapshot present in ``rows``.

    ``rows`` has ``snapshot_id, customer_id, segment_id, published_at``.
    Snapshots not in ``rows`` are left as they are. The write runs in
    dynamic partition overwrite mode: new files are staged, and at commit the
    old folder is deleted and the new one renamed. A new id appears at once;
    a replaced one is missing for a moment, and until a rerun if the job
    fails just then.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        rows.select(
            F.col("customer_id").cast("int"),
            F.col("segment_id").cast("int"),
            F.col("published_at").cast("timestamp"),
            F.col("snapshot_id").cast("long"),
        ).write.mode("overwrite").insertInto(name)
    finally:
        spark.conf.set(key, previous)
    spark.sql(f"REFRESH TABLE {name}")
