"""Segment labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from custseg.schemas import SEGMENT_NAMES, UNKNOWN_SEGMENT


def segment_name(segment_id) -> Column:
    """Dashboard label of a segment id; ``Unknown`` for ids without a label."""
    c = F.col(segment_id) if isinstance(segment_id, str) else segment_id
    expr = None
    for sid, name in SEGMENT_NAMES.items():
        expr = (F.when(c == sid, name) if expr is None else expr.when(c == sid, name))
    return expr.otherwise(UNKNOWN_SEGMENT)
