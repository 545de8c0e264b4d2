"""Event-time parsing rules for payment and scored messages.

All results are independent of the session time zone: instants are built
from text that carries an explicit zone, and wall clocks are kept as
TIMESTAMP_NTZ.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes a raw payment Timestamp may take: a date alone (midnight), or a date
# and HH:mm with optional :ss and an optional fraction of up to 6 digits,
# joined by a space or T and optionally ending in Z or +-HH:mm.
PAYMENT_TIME_SHAPE = (
    r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?)?$"
)

PLAIN_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"

# The consumer's four accepted event-time shapes, tried as one alternation:
# yyyy-MM-dd HH:mm:ss; yyyy-MM-ddTHH:mm:ss; yyyy-MM-ddTHH:mm:ss.SSS with Z or
# an offset; ISO local date-time (HH:mm, optional :ss, optional 1-9 digit
# fraction).
CONSUMER_TIME_SHAPE = (
    r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}"
    r"|T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?"
    r"|T\d{2}:\d{2}:\d{2}\.\d{3}(?:Z|[+-]\d{2}:\d{2}))$"
)

TRAINING_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_payment_time(text: Column) -> Column:
    """Raw payment Timestamp text -> UTC instant (TIMESTAMP), null if unusable.

    Surrounding white space is removed. A trailing Z or offset shifts the
    time to UTC; text without a zone is read as UTC. Impossible dates and
    any other shape give null.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    has_zone = t.rlike(r"(?:Z|[+-]\d{2}:\d{2})$")
    full = F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00"))).otherwise(t)
    # Spark's cast needs seconds before a zone suffix: HH:mm -> HH:mm:00.
    full = F.regexp_replace(
        full, r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2})((?:Z|[+-]\d{2}:\d{2})?)$", "$1:00$2"
    )
    zoned = F.when(has_zone, full).otherwise(F.concat(full, F.lit("Z")))
    other = F.when(t.rlike(PAYMENT_TIME_SHAPE), zoned.try_cast("timestamp"))
    # Most texts need none of these steps.
    return F.when(text.rlike(PLAIN_TIME_SHAPE), F.concat(text, F.lit("Z")).try_cast("timestamp")).otherwise(other)


def parse_training_time(text: Column) -> Column:
    """Training-table Timestamp read strictly as yyyy-MM-dd HH:mm:ss in UTC."""
    return F.when(
        text.rlike(TRAINING_TIME_SHAPE), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def epoch_second(ts: Column) -> Column:
    """Whole epoch second of an instant, the fraction dropped."""
    return F.unix_seconds(ts)


def consumer_event_time(text: Column, fallback: str) -> tuple[Column, Column]:
    """Scored-message event_time text -> (wall clock TIMESTAMP_NTZ, used_fallback).

    Characters up to U+0020 are trimmed from both ends. The four accepted
    shapes keep their wall clock (an offset is dropped, not applied; a
    fraction is kept to microseconds). Anything else, including an
    impossible date, takes `fallback`.
    """
    t = F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    zoned = t.rlike(r"\.\d{3}(?:Z|[+-]\d{2}:\d{2})$")
    wall = F.when(zoned, F.substring(t, 1, 23)).otherwise(
        F.regexp_replace(t, r"(\.\d{6})\d+$", "$1")
    )
    parsed = F.when(t.rlike(CONSUMER_TIME_SHAPE), wall.try_cast("timestamp_ntz"))
    fb = F.lit(fallback).cast("timestamp_ntz")
    return F.coalesce(parsed, fb), parsed.isNull()


def micros_of_second(ntz: Column) -> Column:
    """Microseconds within the second of a wall clock (0..999999)."""
    secs = F.date_part(F.lit("SECOND"), ntz)
    return (secs * F.lit(1_000_000)).cast("long") % F.lit(1_000_000)


def hour_of(ntz: Column) -> Column:
    """A wall clock truncated to its hour, computed from its fields.

    date_trunc on TIMESTAMP_NTZ passes through the session time zone and
    moves wall clocks that fall in a daylight-saving gap; field arithmetic
    does not.
    """
    return F.make_timestamp_ntz(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.lit(0), F.lit(0))


def wall_clock_text(ntz: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a wall clock, independent of the session zone."""
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz), F.second(ntz),
    )


def wall_clock_as_utc(ntz: Column) -> Column:
    """A TIMESTAMP_NTZ wall clock read as a UTC instant, whatever the session zone."""
    secs = F.second(ntz).cast("decimal(16,6)") + micros_of_second(ntz).cast("decimal(16,6)") / F.lit(1_000_000)
    return F.make_timestamp(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
        secs.cast("decimal(16,6)"), F.lit("UTC"),
    )


def utc_wall_clock(ts: Column) -> Column:
    """The TIMESTAMP_NTZ wall clock of an instant in UTC, whatever the session zone."""
    since_1970 = F.unix_micros(ts) * F.lit(dt.timedelta(microseconds=1))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_1970
