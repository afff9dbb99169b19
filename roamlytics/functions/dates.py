"""Parsing of the zone-less ``date_taken`` text.

A date is valid when it has the shape ``y-M-d H:m:s`` with a four-digit year other than
0000 and one- or two-digit other fields, and names a real calendar date and time of day.
The text is read as a zone-less timestamp, so results never depend on the session time
zone; epoch seconds are computed from the calendar fields, i.e. the time read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a readable date: four-digit year (not 0000), then one or two digits per field.
VALID_DATE_SHAPE = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_taken_at(text: Column | str) -> Column:
    """The text as a TIMESTAMP_NTZ, or null when it is not a valid date and time."""
    text = _col(text)
    return F.when(text.rlike(VALID_DATE_SHAPE), text.try_cast("timestamp_ntz"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp, reading it as UTC."""
    ts = _col(ts)
    return (F.unix_date(F.to_date(ts)).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp, built from its fields (no zone conversion)."""
    ts = _col(ts)
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))
