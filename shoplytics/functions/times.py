"""Zone-free conversions between wall-clock (TIMESTAMP_NTZ) times and instants.

Event-time watermarks need instants (TIMESTAMP). Reading a wall-clock time as
the same clock reading in UTC, and back, is plain arithmetic on microseconds,
so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_clock_to_instant(ts: Column) -> Column:
    """The instant whose UTC clock reading equals the wall-clock time `ts`."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts)
    return F.timestamp_micros(micros)


def instant_to_wall_clock(ts: Column) -> Column:
    """The UTC clock reading of instant `ts`, as a wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def wall_clock(value: datetime.datetime) -> Column:
    """A TIMESTAMP_NTZ literal for a naive Python datetime, built from its text so
    neither the Python process's nor the session's time zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def today() -> str:
    """The current date, which jobs take as their last day unless told another."""
    return datetime.date.today().isoformat()
