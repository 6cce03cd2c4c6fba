"""Column expressions built from Spark's own functions (no Python UDFs)."""

from custseg.functions.names import segment_name
from custseg.functions.numbers import (
    floor_div,
    rounded_mean,
    strict_double,
    strict_int,
)
from custseg.functions.times import event_time, invoice_time, utc_day

__all__ = [
    "event_time",
    "floor_div",
    "invoice_time",
    "rounded_mean",
    "segment_name",
    "strict_double",
    "strict_int",
    "utc_day",
]
