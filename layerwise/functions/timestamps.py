"""Local date-time parsing for text columns.

Accepted text: ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm``,
``HH:mm:ss`` or ``HH:mm:ss.fraction``, optionally followed by a zone (``Z``, ``+02:00``,
``+0200``, ``+02``) that is dropped without shifting the time. Impossible dates or times and any
other text give NULL. The result is a ``timestamp_ntz`` (a local date-time).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape test used to decide whether a text column holds dates: four digits, '-', two, '-', two.
DATE_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2}"

LOCAL_DATETIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"
)


def parse_local_timestamp(col: Column | str) -> Column:
    """Parse text to ``timestamp_ntz``; NULL for malformed or impossible values."""
    c = F.col(col) if isinstance(col, str) else col

    def part(i: int) -> Column:
        return F.regexp_extract(c, LOCAL_DATETIME_PATTERN, i)

    def number(i: int, default: str) -> Column:
        text = part(i)
        return F.when(text == "", F.lit(default)).otherwise(text).cast("int")

    fraction = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    seconds = number(6, "0")
    secs = F.concat_ws(".", seconds.cast("string"), fraction).cast("decimal(8,6)")
    stamp = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        number(4, "0"), number(5, "0"), secs)
    valid = c.rlike(LOCAL_DATETIME_PATTERN) & (seconds < 60)
    return F.when(valid, stamp).cast("timestamp_ntz")
