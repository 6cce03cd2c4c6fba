"""Orders once each, though the broker may deliver a message again.

The stream remembers when each message was last seen, by a digest of its value,
and lets go of it after a while. The memory is part of the checkpoint, so a
restart neither loses nor repeats an order.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from custseg.operators.orders import decode_orders, enrich_orders, identified_orders
from custseg.streaming.held_rows import group_of, packed, unpacked

MESSAGE_ID = ["topic", "partition", "offset"]
MEMORY_HOURS = 24


def first_deliveries(messages: DataFrame, memory_hours: int = MEMORY_HOURS) -> DataFrame:
    """Messages of a stream without those that repeat a recent one.

    A message repeats another of its topic that has the same ``digest`` and came
    at most ``memory_hours`` before it, repeats included. ``messages`` needs
    topic, partition, offset, timestamp and digest. Messages may be late by the
    same time; later ones are dropped, since what they repeat may be forgotten.
    """
    memory = memory_hours * 3_600_000_000
    timed = messages.withWatermark("timestamp", f"{memory_hours} hours").withColumns({"micros": F.unix_micros("timestamp"), "held_in": group_of("digest")})

    def keep(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(frames), ignore_index=True)
        seen = unpacked(state.get[0]) if state.exists else rows[["digest", "micros"]].iloc[:0]
        # Messages with one digest stand together: first the time at which it was last seen, then the new ones in order.
        digests = pd.concat([seen["digest"], rows["digest"]], ignore_index=True)
        codes = pd.factorize(digests)[0]
        micros = np.concatenate([seen["micros"], rows["micros"]])
        known = np.zeros(len(seen), np.int64)
        place = np.lexsort([np.concatenate([known, rows["offset"]]), np.concatenate([known, rows["partition"]]), micros, np.arange(len(codes)) >= len(seen), codes])
        codes, micros = codes[place], micros[place]
        other = np.concatenate([[True], codes[1:] != codes[:-1]])
        first = other | (np.diff(micros, prepend=micros[0]) > memory)
        new = place >= len(seen)
        yield rows.iloc[place[first & new] - len(seen)]

        starts = np.flatnonzero(other)
        last = np.maximum.reduceat(micros, starts)
        # A message may be late by the memory, and repeat one that came as much earlier.
        newest = int(last.max())
        needed = last >= newest - 2 * memory
        state.update((packed(pd.DataFrame({"digest": digests.iloc[place[starts[needed]]], "micros": last[needed]})),))
        state.setTimeoutTimestamp((newest + memory) // 1000 + 1)

    kept = timed.groupBy("topic", "held_in").applyInPandasWithState(keep, timed.schema, "seen binary", "append", GroupStateTimeout.EventTimeTimeout)
    return kept.drop("micros", "held_in")


def enriched_once(messages: DataFrame, segments: DataFrame, memory_hours: int = MEMORY_HOURS) -> DataFrame:
    """Each order with its message's topic, partition and offset and its customer's segment, once.

    Messages with equal values are equal orders, so those that name no customer
    with a segment are left out before anything is remembered.
    """
    decoded = identified_orders(decode_orders(messages, [*MESSAGE_ID, "timestamp", "value"]))
    enriched = enrich_orders(decoded.withColumn("digest", F.unhex(F.sha2("value", 256))).drop("value"), segments)
    orders = first_deliveries(enriched, memory_hours)
    return orders.select(*MESSAGE_ID, *[c for c in orders.columns if c not in (*MESSAGE_ID, "timestamp", "digest")])
