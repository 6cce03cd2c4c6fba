"""Order messages: decoding, tagging with segments, encoding, quarantine.

The same functions serve a bounded table of messages and a stream.
Decoding is lenient in the same way as the stream job: a member that is
missing or of the wrong JSON type becomes NULL while the rest of the
order is kept; a value that is not a complete JSON object decodes to all
NULL fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custseg.functions.evaluation import once
from custseg.functions.times import event_time
from custseg.schemas import NO_SEGMENT, ORDER_COLUMNS, ORDER_SCHEMA

_TEXT_FIELDS = [f.name for f in ORDER_SCHEMA.fields if f.dataType.simpleString() == "string"]
# Text members are read as they are first, since any other type could be written as text.
_ORDER_DDL = ", ".join(
    f"{f.name} {'VARIANT' if f.name in _TEXT_FIELDS else f.dataType.simpleString().upper()}" for f in ORDER_SCHEMA.fields
)
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decoded_value(value_col: str = "value"):
    """The JSON value of a message as a struct of the six order fields.

    NULL unless the value is one complete JSON object: put in brackets, it
    has to be a list of one member, so nothing may follow the object.
    """
    text = F.col(value_col).cast("string")
    complete = F.try_parse_json(text).isNotNull() & F.json_object_keys(text).isNotNull()
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    read = F.from_json(text, _ORDER_DDL, _STRICT)

    def member(read: Column, name: str) -> Column:
        value = read.getField(name)
        if name not in _TEXT_FIELDS:
            return value.alias(name)
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")).alias(name)

    order = once(read, lambda read: F.struct(*[member(read, name) for name in ORDER_COLUMNS]))
    return F.when(complete & alone, order)


def decode_orders(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The six order fields of each message plus TotalPrice.

    ``keep`` names message columns to carry along (such as ``topic``,
    ``partition`` and ``offset``); by default they are dropped.

    ``inline`` makes columns of the order's fields, and of NULL a row of NULLs.
    A filter on fields selected from the order would decode each message again.
    """
    orders = messages.select(*(keep or []), F.inline(F.array(decoded_value())))
    return orders.withColumn("TotalPrice", F.col("Quantity") * F.col("UnitPrice"))


def identified_orders(orders: DataFrame) -> DataFrame:
    """Orders that name a customer. Quantity and price are not checked."""
    return orders.where(F.col("CustomerID").isNotNull())


def with_event_time(orders: DataFrame) -> DataFrame:
    """Add EventTime read from the ISO local InvoiceDate (UTC when no zone)."""
    return orders.withColumn("EventTime", event_time("InvoiceDate"))


def enrich_orders(orders: DataFrame, segments: DataFrame, how: str = "inner") -> DataFrame:
    """Tag each order with its customer's segment.

    ``how="inner"`` drops orders of customers without a segment;
    ``how="left"`` keeps them with SegmentID -1. The segment table has one
    row per customer, so a heavy customer only skews the order side; the
    planner's adaptive skew handling splits such a partition in batch.
    """
    seg = segments.select("CustomerID", "SegmentID")
    if how == "inner":
        joined = orders.join(seg, "CustomerID")
        segment = F.col("SegmentID")
    elif how == "left":
        joined = orders.join(seg, "CustomerID", "left")
        segment = F.coalesce(F.col("SegmentID"), F.lit(NO_SEGMENT))
    else:
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    others = [c for c in orders.columns if c not in ("CustomerID", "SegmentID")]
    return joined.select("CustomerID", *others, segment.cast("int").alias("SegmentID"))


def latest_orders(enriched: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest enriched orders by event time (live feed).

    Ties: InvoiceNo descending, then TotalPrice descending with NULL last,
    then CustomerID ascending.
    """
    return newest_orders(with_event_time(enriched), n)


def newest_orders(timed: DataFrame, n: int) -> DataFrame:
    """The order of the live feed over enriched orders that have an EventTime column."""
    return (
        timed.where(F.col("EventTime").isNotNull())
        .select("CustomerID", "InvoiceNo", "TotalPrice", "SegmentID", "EventTime")
        .orderBy(
            F.col("EventTime").desc(),
            F.col("InvoiceNo").desc(),
            F.col("TotalPrice").desc_nulls_last(),
            F.col("CustomerID").asc(),
        )
        .limit(n)
    )


def encode_orders(orders: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Orders as keyed messages: key = CustomerID text, value = JSON object.

    The object holds ``columns``, by default those of an order as it arrives;
    NULL fields are left out.
    """
    return orders.select(
        F.col("CustomerID").cast("string").alias("key"),
        F.to_json(F.struct(*columns)).alias("value"),
    )


def rejected_messages(messages: DataFrame, segments: DataFrame) -> DataFrame:
    """Messages the enrichment drops, by topic, partition and offset.

    Reason is ``undecodable`` when the value is NULL or not a complete JSON
    object, else ``no_customer`` when it names no customer (absent, null
    or mistyped), else ``unsegmented`` when the customer has no segment.
    """
    ids = ["topic", "partition", "offset"]
    decoded = messages.select(*ids, decoded_value().alias("_order")).select(
        *ids, F.col("_order").isNull().alias("_undecodable"), F.col("_order.CustomerID").alias("CustomerID")
    )
    # Messages without a customer match no segment; keys below all customer ids spread them over the join's tasks.
    nobody = F.lit(-(2**40)) - F.pmod(F.xxhash64(*ids), F.lit(2**20))
    decoded = decoded.withColumn("_key", F.coalesce(F.col("CustomerID").cast("long"), nobody))
    known = segments.select(F.col("CustomerID").cast("long").alias("_key"), F.lit(True).alias("_segmented"))
    tagged = decoded.join(known, "_key", "left")
    reason = (
        F.when(F.col("_undecodable"), "undecodable")
        .when(F.col("CustomerID").isNull(), "no_customer")
        .when(F.col("_segmented").isNull(), "unsegmented")
    )
    return tagged.select(*ids, reason.alias("Reason")).where(F.col("Reason").isNotNull())
