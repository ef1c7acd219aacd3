"""Timestamp parsing for the log formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date-time text of the session logs: year-month-day hour:minute:second with
# one- or two-digit fields and an optional fraction of a second.
LOG_TIMESTAMP_FORMAT = "yyyy-M-d H:m:s[.SSSSSSSSS]"


def parse_utc_timestamp(c: Column | str, fmt: str = LOG_TIMESTAMP_FORMAT) -> Column:
    """Parse text to a timestamp taken as UTC; NULL when it is not a real time.

    Parsing is strict, so a day that does not exist (30 February) gives NULL.
    Fractions beyond microseconds are truncated. The text is read with an
    explicit offset, so the session's time zone and its clock changes don't
    matter.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(F.concat(col, F.lit(" Z")), F.lit(f"{fmt} X"))
