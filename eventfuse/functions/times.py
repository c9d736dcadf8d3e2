"""Event-time parsing of ISO 8601 text into UTC instants.

Spark's datetime patterns parse case-insensitively and each zone letter accepts a different
set of offsets, so the exact accepted form is fixed by a regular expression first and the
instant is then computed by `try_to_timestamp`. Text that does not parse gives NULL; callers
keep the row and its text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SS, an optional fraction of 1-6 digits, then Z, +HH, +HHMM or +HH:MM.
ISO_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
# The feeds' documented pattern yyyy-MM-dd'T'HH:mm:ssX: whole seconds, then Z, +HH or +HHMM.
WHOLE_SECOND_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)$"

_COLON_OFFSET = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_COMPACT_OFFSET = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"
WHOLE_SECOND_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"


def parse_iso_time(text: Column) -> Column:
    """UTC instant of ISO 8601 text with an optional 1-6 digit fraction and a zone."""
    parsed = F.coalesce(
        F.try_to_timestamp(text, F.lit(_COLON_OFFSET)),
        F.try_to_timestamp(text, F.lit(_COMPACT_OFFSET)),
    )
    return F.when(text.rlike(ISO_FORM), parsed)


def parse_whole_second_time(text: Column) -> Column:
    """UTC instant of whole-second ISO 8601 text ending in Z, +HH or +HHMM; else NULL."""
    return F.when(
        text.rlike(WHOLE_SECOND_FORM), F.try_to_timestamp(text, F.lit(WHOLE_SECOND_PATTERN))
    )


TIME_PARSERS = {"iso": parse_iso_time, "whole_seconds": parse_whole_second_time}


# Calendar fields in UTC, computed from epoch seconds so that they do not depend on the
# session time zone (to_date, date_trunc and hour follow spark.sql.session.timeZone).

def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_hour_of_day(ts: Column) -> Column:
    """The UTC hour of day, 0-23."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")
