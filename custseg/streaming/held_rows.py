"""Rows that a stream keeps as the state of a group, packed as one value.

A group of state holds the rows of many keys. Arrow packs them column by column
and compresses them, so that they take less room than a state for each key, and
a task handles all keys of a group at once.
"""

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Number of groups. A group that gets news is written anew, so each has only a small part of all rows.
GROUPS = 1 << 9


def group_of(*columns: str | Column) -> Column:
    """The group in which rows with these values are kept."""
    return F.pmod(F.xxhash64(*columns), F.lit(GROUPS)).cast("int")


def packed(rows: pd.DataFrame) -> bytes:
    batch = pa.RecordBatch.from_pandas(rows, preserve_index=False).replace_schema_metadata()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(held: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(held).read_all().to_pandas()
