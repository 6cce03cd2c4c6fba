"""Time parsing that does not depend on the session time zone.

Invoice and order times are wall-clock text without a zone. Both are read
as UTC by attaching an explicit offset before parsing, so a job gives the
same instants whatever ``spark.sql.session.timeZone`` is set to.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from custseg.schemas import INVOICE_TIME_FORMAT

# Order times: yyyy-MM-ddTHH:mm, optional :ss and 1-9 fraction digits,
# optional Z or +hh:mm / -hh:mm.
ISO_LOCAL_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?\z"
ISO_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"
# Invoice times: 1- or 2-digit day, month and hour, 4-digit year, 2-digit minute.
INVOICE_TIME_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def invoice_time(text, fmt: str = INVOICE_TIME_FORMAT) -> Column:
    """Parse invoice time text with ``fmt`` as UTC wall-clock time.

    The whole text must match: surrounding white space, seconds, two-digit
    years, padding beyond two digits and impossible dates such as 31/2 give
    NULL (never an error).
    """
    parsed = F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(fmt + " Z"))
    return F.when(_col(text).rlike(INVOICE_TIME_TEXT), parsed) if fmt == INVOICE_TIME_FORMAT else parsed


def utc_day(ts) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def event_time(text) -> Column:
    """Read ISO local order time text as a timestamp.

    Accepts ``yyyy-MM-ddTHH:mm`` with optional seconds, a 1-9 digit
    fraction (digits past the microsecond are dropped) and an optional
    ``Z`` or ``+hh:mm`` offset. Text without an offset is UTC. Anything
    else, such as ``yesterday``, gives NULL.
    """
    t = _col(text)
    # Spark's cast wants seconds before a zone, so give minute times ":00".
    with_seconds = F.regexp_replace(t, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(?!:)", "$1:00")
    zoned = F.when(t.rlike(ISO_ZONE_SUFFIX), with_seconds).otherwise(F.concat(with_seconds, F.lit("Z")))
    return F.when(t.rlike(ISO_LOCAL_TIME), zoned.try_cast("timestamp"))
