"""Dashboard answers: segment summary, headline figures, chart data, lookups.

Means are rounded to two decimals half away from zero. The lifetime-value
figure is deliberately the customer-weighted mean of the already rounded
segment spends, rounded again, as the dashboard has always shown it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custseg.functions.names import segment_name
from custseg.functions.numbers import rounded_mean
from custseg.schemas import DEFAULT_LOOKUP_CUSTOMER, DEFAULT_ORDER_VALUE, NO_SEGMENT


def segmented_profiles(profile: DataFrame, segments: DataFrame) -> DataFrame:
    """Profiles of customers that have a segment (inner join on CustomerID).

    Both sides hold one row per customer and grow with the customer base,
    so the join is left to the planner (broadcast only when the runtime
    size of a side is under Spark's threshold).
    """
    return profile.join(segments.select("CustomerID", "SegmentID"), "CustomerID").select(
        "CustomerID", "Recency", "Frequency", "Monetary", "SegmentID"
    )


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Per non-empty segment: count, rounded mean R, F, M and the name."""
    return (
        segmented.groupBy("SegmentID")
        .agg(
            F.count(F.lit(1)).alias("TotalCustomers"),
            F.sum(F.col("Recency").cast("long")).alias("_r"),
            F.sum("Frequency").alias("_f"),
            F.avg("Monetary").alias("_m"),
        )
        .select(
            F.col("SegmentID").cast("int").alias("SegmentID"),
            "TotalCustomers",
            rounded_mean("_r", "TotalCustomers").alias("AvgRecency"),
            rounded_mean("_f", "TotalCustomers").alias("AvgFrequency"),
            F.round("_m", 2).alias("AvgMonetary"),
            segment_name("SegmentID").alias("Description"),
        )
        .orderBy("SegmentID")
    )


def platform_kpis(summary: DataFrame) -> DataFrame:
    """One row: TotalCustomers and AvgCLV (NULL when there is no segment)."""
    n = F.col("TotalCustomers")
    cents = F.round(F.col("AvgMonetary") * 100).cast("long")
    return summary.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("TotalCustomers"),
        (rounded_mean(F.sum(cents * n), F.sum(n), 0) / 100).alias("AvgCLV"),
    )


def segment_distribution(summary: DataFrame) -> DataFrame:
    """Chart data: label, customer count, share of customers and mean spend.

    The summary has one row per segment, so the share's total is a window
    over a handful of rows.
    """
    everyone = Window.partitionBy()
    return summary.select(
        "SegmentID",
        F.concat(F.lit("Cluster "), F.col("SegmentID").cast("string")).alias("Label"),
        F.col("TotalCustomers").alias("Customers"),
        (F.col("TotalCustomers") / F.sum("TotalCustomers").over(everyone)).alias("Share"),
        "AvgMonetary",
    )


def order_value(value) -> "F.Column":
    """The entered order value to two decimals; 150 when missing, NaN or 0."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull() | F.isnan(v) | (v == 0), F.lit(DEFAULT_ORDER_VALUE))
        .otherwise(F.round(v, 2))
        .cast("double")
    )


def lookup_customers(requests: DataFrame, segments: DataFrame) -> DataFrame:
    """Answer each lookup request with the customer's current segment.

    ``requests`` has request_id, customer_id and order_value. One row per
    request; customers without a segment get -1 / Unclassified. The order
    value is only echoed and never changes the segment.
    """
    asked = requests.select(
        "request_id",
        F.coalesce(F.col("customer_id"), F.lit(DEFAULT_LOOKUP_CUSTOMER)).cast("int").alias("CustomerID"),
        order_value("order_value").alias("NewOrderValue"),
    )
    answered = asked.join(segments.select("CustomerID", "SegmentID"), "CustomerID", "left")
    segment = F.coalesce(F.col("SegmentID"), F.lit(NO_SEGMENT)).cast("int")
    return answered.select(
        "request_id",
        "CustomerID",
        "NewOrderValue",
        segment.alias("SegmentID"),
        segment_name(segment).alias("SegmentDescription"),
    )


def lookup_customer(
    spark: SparkSession,
    segments: DataFrame,
    customer_id: int | None = None,
    value: float | None = None,
) -> DataFrame:
    """Exactly one row answering a single lookup.

    The segment table is filtered on the customer id before the join, so
    the predicate reaches the Parquet scan and skips row groups of a table
    sorted by CustomerID.
    """
    request = spark.createDataFrame(
        [(0, customer_id, value)], "request_id BIGINT, customer_id INT, order_value DOUBLE"
    )
    wanted = DEFAULT_LOOKUP_CUSTOMER if customer_id is None else int(customer_id)
    one = segments.where(F.col("CustomerID") == F.lit(wanted))
    return lookup_customers(request, one).drop("request_id")
