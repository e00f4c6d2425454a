"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def local_wall_time(seconds: Column, tz: str = "UTC") -> Column:
    """Epoch seconds to the wall-clock TIMESTAMP_NTZ of zone ``tz``.

    Built on TIMESTAMP_NTZ arithmetic, so the result is the same whatever the
    session time zone is.
    """
    utc_wall = F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def fixed_offset_seconds(tz: str) -> int | None:
    """The constant UTC offset of ``tz`` in seconds (``UTC``, ``+08:00``, ``-0530``), or None for a named zone."""
    if tz.upper() in ("UTC", "Z", "GMT"):
        return 0
    match = re.fullmatch(r"([+-])(\d{2}):?(\d{2})", tz)
    if not match:
        return None
    sign = 1 if match.group(1) == "+" else -1
    return sign * (int(match.group(2)) * 3600 + int(match.group(3)) * 60)


def local_date(seconds: Column, tz: str = "UTC") -> Column:
    """Calendar date of an epoch-seconds instant in zone ``tz``.

    For a fixed offset this is integer arithmetic on the epoch value (several
    times cheaper than building timestamps); a named zone goes through its
    wall-clock time, daylight saving included.
    """
    offset = fixed_offset_seconds(tz)
    if offset is None:
        return F.to_date(local_wall_time(seconds, tz))
    return F.date_from_unix_date(F.floor((seconds + F.lit(offset)) / F.lit(86400)).try_cast("int"))


def local_hour(seconds: Column, tz: str = "UTC") -> Column:
    """Two-digit hour '00'..'23' of an epoch-seconds instant in zone ``tz``."""
    offset = fixed_offset_seconds(tz)
    if offset is None:
        return F.date_format(local_wall_time(seconds, tz), "HH")
    hour = F.floor(F.pmod(seconds + F.lit(offset), F.lit(86400)) / F.lit(3600)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")
