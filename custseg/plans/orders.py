"""Reports over a bounded table of order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.operators import orders as ops
from custseg.plans.segmentation import CURRENT_SEGMENTS_SQL, current_segments
from custseg.sources.catalog import read_table, run_folder
from custseg.sources.orders import publish_orders


def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_messages")


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decode_orders(order_messages(spark, data_dir))


def identified_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.identified_orders(decode_order_messages(spark, data_dir))


def order_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_event_time(identified_orders(spark, data_dir)).select(
        "CustomerID", "InvoiceNo", "InvoiceDate", "EventTime"
    )


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.enrich_orders(identified_orders(spark, data_dir), current_segments(spark, data_dir))


def enrich_orders_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.enrich_orders(
        identified_orders(spark, data_dir), current_segments(spark, data_dir), how="left"
    )


def latest_orders(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return ops.latest_orders(enrich_orders(spark, data_dir), n)


def order_message_rejects(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Messages the enrichment drops, written to a quarantine folder.

    Returns the quarantine as read back from the folder.
    """
    rejects = ops.rejected_messages(order_messages(spark, data_dir), current_segments(spark, data_dir))
    path = quarantine_path or f"{run_folder(spark, 'order_message_rejects')}/quarantine"
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def encode_order_messages(
    spark: SparkSession, data_dir: str, path: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Re-encode the identified orders as keyed messages and publish them.

    Publishes to a folder (``path``) in ``format``; returns the messages
    as read back, with key and value as text.
    """
    messages = ops.encode_orders(identified_orders(spark, data_dir))
    path = path or f"{run_folder(spark, 'encode_order_messages')}/messages"
    publish_orders(messages, path=path, format=format, mode="overwrite")
    back = spark.read.format(format).load(path)
    return back.select(F.col("key").cast("string"), F.col("value").cast("string"))


# DuckDB statements of the order reports (test oracles). A member counts
# only when its JSON type fits: integers for CustomerID and Quantity, any
# number for UnitPrice, strings for the text fields.

DECODED_ORDERS_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS v
  FROM order_messages),
o AS (
  SELECT topic, "partition", "offset", v IS NULL AS undecodable,
    CASE WHEN json_type(v, '$.CustomerID') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract(v, '$.CustomerID') AS INTEGER) END AS CustomerID,
    CASE WHEN json_type(v, '$.InvoiceNo') = 'VARCHAR' THEN json_extract_string(v, '$.InvoiceNo') END AS InvoiceNo,
    CASE WHEN json_type(v, '$.Quantity') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract(v, '$.Quantity') AS INTEGER) END AS Quantity,
    CASE WHEN json_type(v, '$.UnitPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(v, '$.UnitPrice') AS DOUBLE) END AS UnitPrice,
    CASE WHEN json_type(v, '$.Country') = 'VARCHAR' THEN json_extract_string(v, '$.Country') END AS Country,
    CASE WHEN json_type(v, '$.InvoiceDate') = 'VARCHAR' THEN json_extract_string(v, '$.InvoiceDate') END AS InvoiceDate
  FROM m)
SELECT *, Quantity * UnitPrice AS TotalPrice FROM o
"""

ORDER_FIELDS = "CustomerID, InvoiceNo, Quantity, UnitPrice, Country, InvoiceDate, TotalPrice"

DECODE_ORDERS_SQL = f"SELECT {ORDER_FIELDS} FROM ({DECODED_ORDERS_SQL})"

IDENTIFIED_ORDERS_SQL = f"SELECT {ORDER_FIELDS} FROM ({DECODED_ORDERS_SQL}) WHERE CustomerID IS NOT NULL"

ENRICH_ORDERS_SQL = f"""
SELECT o.*, s.SegmentID FROM ({IDENTIFIED_ORDERS_SQL}) o JOIN ({CURRENT_SEGMENTS_SQL}) s USING (CustomerID)
"""

ENRICH_ORDERS_LEFT_SQL = f"""
SELECT o.*, coalesce(s.SegmentID, -1) AS SegmentID
FROM ({IDENTIFIED_ORDERS_SQL}) o LEFT JOIN ({CURRENT_SEGMENTS_SQL}) s USING (CustomerID)
"""

ORDER_REJECTS_SQL = f"""
SELECT topic, "partition", "offset", Reason FROM (
  SELECT d.topic, d."partition", d."offset", CASE
    WHEN d.undecodable THEN 'undecodable'
    WHEN d.CustomerID IS NULL THEN 'no_customer'
    WHEN s.CustomerID IS NULL THEN 'unsegmented' END AS Reason
  FROM ({DECODED_ORDERS_SQL}) d LEFT JOIN ({CURRENT_SEGMENTS_SQL}) s ON d.CustomerID = s.CustomerID)
WHERE Reason IS NOT NULL
"""
