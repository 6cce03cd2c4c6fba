"""Event-time window counts over orders (batch or stream).

Windows start on whole UTC hours (or quarter hours when sliding), since
Spark aligns them on epoch time. Without a watermark every order counts,
however late, and the state holds one small row per window; with a
watermark, windows are emitted once closed and late orders are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custseg.operators.orders import with_event_time


def _timed(orders: DataFrame, watermark: str | None) -> DataFrame:
    timed = with_event_time(orders).where(F.col("EventTime").isNotNull())
    if watermark:
        timed = timed.withWatermark("EventTime", watermark)
    return timed


def _window(length: str, slide: str | None):
    return F.window("EventTime", length, slide) if slide else F.window("EventTime", length)


def order_counts(
    orders: DataFrame,
    length: str = "1 hour",
    slide: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Orders per event-time window: window_start, window_end, orders."""
    return (
        _timed(orders, watermark)
        .groupBy(_window(length, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "orders",
        )
    )


def segment_revenue(
    enriched: DataFrame,
    length: str = "1 hour",
    watermark: str | None = None,
) -> DataFrame:
    """Orders and revenue per window and segment.

    revenue sums the non-NULL totals (negative ones included) and is NULL
    when every total in the group is NULL.
    """
    return (
        _timed(enriched, watermark)
        .groupBy(_window(length, None).alias("w"), "SegmentID")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("TotalPrice").alias("revenue"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col("SegmentID").cast("int").alias("SegmentID"),
            "orders",
            "revenue",
        )
    )
