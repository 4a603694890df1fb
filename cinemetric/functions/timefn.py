"""Time expressions over epoch seconds, all in UTC and independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_SECONDS = 604800
HALF_WEEK_SECONDS = 302400
# Epoch 0 is a Thursday; shifting by half a day plus three and a half days
# puts the rounding boundary at Wednesday 12:00 and the week start on Sunday.
_SUNDAY_SHIFT = 43200


def round_to_week(ts) -> Column:
    """Nearest Sunday 00:00 UTC as epoch seconds; Wednesday 12:00 rounds up."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return t + F.lit(HALF_WEEK_SECONDS) - F.pmod(t + F.lit(_SUNDAY_SHIFT), F.lit(WEEK_SECONDS))


def epoch_to_timestamp(ts) -> Column:
    """UTC wall-clock time of epoch seconds as ``timestamp_ntz``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", t, epoch)


def delivery_day(archive) -> Column:
    """The yyyy/mm/dd date in an archive path, as a date; null without one."""
    a = F.col(archive) if isinstance(archive, str) else archive
    return F.try_to_date(F.regexp_extract(a, r"([0-9]{4}/[0-9]{2}/[0-9]{2})", 1), "yyyy/MM/dd")


def catalogue_day(archive) -> Column:
    """The yyyy-mm-dd or yyyy/mm/dd date in a catalogue archive path, as a date; null without one."""
    a = F.col(archive) if isinstance(archive, str) else archive
    text = F.regexp_extract(a, r"([0-9]{4})[-/]([0-9]{2})[-/]([0-9]{2})", 0)
    return F.try_to_date(F.regexp_replace(text, "/", "-"), "yyyy-MM-dd")


def day_start_epoch(day) -> Column:
    """Epoch seconds of 00:00 UTC of a date."""
    d = F.col(day) if isinstance(day, str) else day
    return F.unix_date(d).cast("long") * F.lit(86400)
