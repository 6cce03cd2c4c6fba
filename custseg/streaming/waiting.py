"""Orders that wait until their customer has a segment.

Orders and published segments are two streams. An order of a customer without a
segment is held as state until one is published, or until it has waited long
enough and goes out as unclassified. What is held is part of the checkpoint, so
a restart neither loses nor repeats an order.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from custseg.operators.orders import decode_orders, identified_orders
from custseg.schemas import NO_SEGMENT
from custseg.streaming.deliveries import MESSAGE_ID
from custseg.streaming.held_rows import group_of, packed, unpacked

WAIT_HOURS = 2
#: How much later than newer ones messages and segments may come.
LATE = "10 minutes"
#: The orders of a busy customer are spread over this many slots, each with all segments of the customer.
SPREAD = 64
#: Share of all orders that makes a customer busy, so that there are at most a hundred.
BUSY_SHARE = 0.01

_TICK, _SEGMENT, _ORDER = range(3)
_EVENT = "kind int, CustomerID int, slot int, time timestamp, micros long, topic string, partition int, offset long, InvoiceNo string, TotalPrice double, snapshot_id long, SegmentID int"
_HELD = ["CustomerID", "slot", "micros", *MESSAGE_ID, "InvoiceNo", "TotalPrice"]
_MARKS = ["CustomerID", "slot", "micros", "snapshot_id", "SegmentID"]
_TAGGED = "topic string, partition int, offset long, CustomerID int, InvoiceNo string, TotalPrice double, SegmentID int, tagged long"
_TAGGED_NAMES = [field.split()[0] for field in _TAGGED.split(", ")]


def _events(rows: DataFrame, kind: int, **columns) -> DataFrame:
    """Rows of one kind in the layout that all kinds share; numbers that a kind doesn't have are 0."""
    fields = [field.split() for field in _EVENT.split(", ")]
    known = {"kind": F.lit(kind), "micros": F.unix_micros("time")} | columns
    empty = lambda type_: F.lit(0 if type_ in ("int", "long") else None)
    return rows.select(*[known.get(name, F.col(name) if name in rows.columns else empty(type_)).cast(type_).alias(name) for name, type_ in fields])


def busy_customers(messages: DataFrame, share: float = BUSY_SHARE) -> list[int]:
    """Customers with more than this share of the orders in a table of messages."""
    counts = identified_orders(decode_orders(messages)).groupBy("CustomerID").count()
    many = share * counts.agg(F.sum("count")).scalar()
    return sorted(row["CustomerID"] for row in counts.where(F.col("count") > many).collect())


def tag_when_segmented(
    messages: DataFrame,
    segments: DataFrame,
    ticks: DataFrame,
    wait_hours: float = WAIT_HOURS,
    late: str = LATE,
    busy: Sequence[int] = (),
) -> DataFrame:
    """Each identified order with its customer's segment and the time at which it got it.

    An order takes the segment that was published last at its broker time; if
    there is none, the first one published within ``wait_hours``; else -1 when
    that time is over. ``segments`` has customer_id, segment_id, snapshot_id and
    published_at; of rows published at once the greatest snapshot counts.

    Orders go out once both streams are past TaggedAt by ``late``; rows that are
    later than that are dropped. A stream without news would hold up the other,
    so ``ticks`` (a stream with the column time) says up to when both are complete.
    Orders of the customers in ``busy`` are spread over several tasks; the list
    must stay the same between restarts.
    """
    wait = int(wait_hours * 3_600_000_000)
    orders = identified_orders(decode_orders(messages, [*MESSAGE_ID, "timestamp"])).withColumnRenamed("timestamp", "time")
    is_busy = lambda customer: F.col(customer).isin(list(busy))
    slot = F.when(is_busy("CustomerID"), F.pmod(F.xxhash64(*MESSAGE_ID), F.lit(SPREAD))).otherwise(0)
    published = segments.where("customer_id is not null and published_at is not null").withColumn("slot", F.explode(F.sequence(F.lit(0), F.when(is_busy("customer_id"), SPREAD - 1).otherwise(0))))
    published = published.withColumnsRenamed({"published_at": "time", "customer_id": "CustomerID", "segment_id": "SegmentID"})
    clock = _events(ticks, _TICK)
    timed = _events(orders, _ORDER, slot=slot).union(clock).withWatermark("time", late)
    timed = timed.union(_events(published, _SEGMENT).union(clock).withWatermark("time", late))

    def tag(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        complete = state.getCurrentWatermarkMs() * 1000
        held, marks = ([unpacked(rows)] for rows in state.get) if state.exists else ([], [])
        for rows in [] if state.hasTimedOut else frames:
            held.append(rows.loc[rows["kind"] == _ORDER, _HELD])
            marks.append(rows.loc[rows["kind"] == _SEGMENT, _MARKS])
        held = pd.concat(held, ignore_index=True)
        marks = pd.concat(marks, ignore_index=True).sort_values(_MARKS).drop_duplicates(_MARKS[:3], keep="last")

        owner = lambda rows: rows["CustomerID"].to_numpy(np.int64) * SPREAD + rows["slot"].to_numpy()
        owners, published, segments = owner(marks), marks["micros"].to_numpy(), marks["SegmentID"].to_numpy()
        customers, sent = owner(held), held["micros"].to_numpy()
        # After each order in this arrangement comes the next segment, and before it the one of its time.
        is_order = np.arange(len(marks) + len(held)) >= len(marks)
        place = np.lexsort([is_order, np.concatenate([published, sent]), np.concatenate([owners, customers])])
        after = np.empty(len(place), np.int64)
        after[place] = np.cumsum(~is_order[place])
        after = after[len(marks) :]

        at, segment = sent + wait, np.full(len(held), NO_SEGMENT)
        for k in (after, after - 1):
            own = np.flatnonzero((k >= 0) & (k < len(marks)))
            own = own[owners[k[own]] == customers[own]]
            own = own[published[k[own]] <= sent[own] + wait]
            at[own] = np.maximum(published[k[own]], sent[own])
            segment[own] = segments[k[own]]
        done = at <= complete
        if done.any():
            yield held[done].assign(SegmentID=segment[done], tagged=at[done])[_TAGGED_NAMES]

        # Later orders and those still held need the segment of their time and all after it.
        waiting = held[~done]
        oldest = min(complete, waiting["micros"].min()) if len(waiting) else complete
        replaced = (owners[1:] == owners[:-1]) & (published[1:] <= oldest)
        marks = marks[~np.append(replaced, np.zeros(min(len(marks), 1), bool))]
        if len(waiting) or len(marks):
            state.update((packed(waiting), packed(marks)))
        elif state.exists:
            state.remove()
        if len(waiting):
            state.setTimeoutTimestamp(-(-int(at[~done].min()) // 1000))

    tagged = timed.withColumn("held_in", group_of("CustomerID", "slot")).groupBy("held_in")
    tagged = tagged.applyInPandasWithState(tag, _TAGGED, "orders binary, segments binary", "append", GroupStateTimeout.EventTimeTimeout)
    return tagged.withColumn("TaggedAt", F.timestamp_micros("tagged")).drop("tagged")
