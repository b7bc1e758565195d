"""UTC date and time helpers that do not depend on the session time zone.

Exchanges give times as epoch seconds (derivatives) or ISO-8601 text ending
in ``Z`` (spot). The journal wants ``yyyy-MM-dd`` and ``HH:mm:ss`` in UTC.
These helpers compute both with integer arithmetic on epoch values, so the
result is UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86400

# ISO-8601 UTC text: date, 'T', time, optional 1-9 fraction digits, 'Z'.
ISO_UTC_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.(\d{1,9}))?Z$"


def utc_date_of_epoch(epoch_s: Column) -> Column:
    """Epoch seconds → UTC DATE."""
    return F.date_from_unix_date(F.floor(epoch_s / SECONDS_PER_DAY).cast(T.IntegerType()))


def utc_clock_of_epoch(epoch_s: Column) -> Column:
    """Epoch seconds → UTC time of day as ``HH:mm:ss``."""
    sod = F.pmod(epoch_s, F.lit(SECONDS_PER_DAY))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (sod / 3600).cast(T.IntegerType()),
        ((sod % 3600) / 60).cast(T.IntegerType()),
        (sod % 60).cast(T.IntegerType()),
    )
    return F.when(epoch_s.isNotNull(), clock)


def utc_iso_of_epoch(epoch_s: Column) -> Column:
    """Epoch seconds → ``yyyy-MM-ddTHH:mm:ss`` in UTC (no fraction, no zone)."""
    return F.concat(
        utc_date_of_epoch(epoch_s).cast(T.StringType()), F.lit("T"), utc_clock_of_epoch(epoch_s)
    )


def epoch_of_ts(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_date_of_ts(ts: Column) -> Column:
    return utc_date_of_epoch(F.unix_seconds(ts))


def utc_clock_of_ts(ts: Column) -> Column:
    return utc_clock_of_epoch(F.unix_seconds(ts))


def utc_iso_of_ts(ts: Column) -> Column:
    return utc_iso_of_epoch(F.unix_seconds(ts))


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 UTC text with 0-9 fraction digits → TIMESTAMP.

    Digits past the microsecond are truncated. Anything else, including
    impossible dates, gives null. The offset is written into the parsed text,
    so the session time zone does not matter.
    """
    date = F.regexp_extract(text, ISO_UTC_PATTERN, 1)
    clock = F.regexp_extract(text, ISO_UTC_PATTERN, 2)
    frac = F.rpad(F.substring(F.regexp_extract(text, ISO_UTC_PATTERN, 4), 1, 6), 6, "0")
    normal = F.concat(date, F.lit(" "), clock, F.lit("."), frac, F.lit("+0000"))
    return F.when(
        F.coalesce(text.rlike(ISO_UTC_PATTERN), F.lit(False)),
        F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSZ")),
    )


# ISO-8601: a date, or date and time with optional seconds, fraction and offset.
ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})(T(\d{2}:\d{2})(:(\d{2})([.,](\d{1,9}))?)?(Z|([+-]\d{2})(:?(\d{2}))?)?)?\z"


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text → TIMESTAMP: a bare date is midnight, a time without an offset is UTC; other text gives null."""

    def part(group: int, default: str) -> Column:
        found = F.regexp_extract(text, ISO_PATTERN, group)
        return F.when(found == "", default).otherwise(found)

    fraction = F.rpad(F.substring(F.regexp_extract(text, ISO_PATTERN, 7), 1, 6), 6, "0")
    normal = F.concat(
        part(1, ""), F.lit(" "), part(3, "00:00"), F.lit(":"), part(5, "00"), F.lit("."), fraction, part(9, "+00"), part(11, "00")
    )
    return F.when(F.coalesce(text.rlike(ISO_PATTERN), F.lit(False)), F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSZ")))
