"""Time functions on wall-clock timestamps without zone (``timestamp_ntz``).

All timestamps stay ``timestamp_ntz`` so that results never depend on the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Poll n of the sync ran at POLL_EPOCH + n * POLL_SECONDS; poll 0 is the
# initial full snapshot.
POLL_EPOCH = "2025-01-01 00:00:00"
POLL_SECONDS = 10


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_clock(value: _dt.datetime | str) -> Column:
    """A fixed wall-clock time, the same in every session time zone.

    The literal is made from text: a Python datetime would pass through the zone.
    """
    return F.lit(str(value)).cast("timestamp_ntz")


def poll_time(batch_id: Column | str = "batch_id") -> Column:
    """Wall-clock time of the poll that delivered ``batch_id``."""
    return wall_clock(POLL_EPOCH) + F.make_dt_interval(secs=_c(batch_id) * F.lit(POLL_SECONDS))


def effective_version(
    version: Column | str = "updated_at", batch_id: Column | str = "batch_id"
) -> Column:
    """The version stamp of a row; a NULL stamp counts as its poll's time."""
    return F.coalesce(_c(version), poll_time(batch_id))


def whole_seconds(ts: Column | str, rounded: bool = False) -> Column:
    """Cuts a timestamp to the whole second below, staying ``timestamp_ntz``.

    ``rounded`` takes the nearest second instead, half a second going up, as a
    database does when it stores a stamp in a column without fractions.
    """
    t = _c(ts)
    if rounded:
        t = t + F.expr("INTERVAL '0.5' SECOND")
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t)
    )


def to_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_c(ts))


def local_now(zone: str, instant: _dt.datetime | None = None) -> Column:
    """``now()`` as wall-clock time in ``zone``, rounded to the second as the source stores it.

    ``instant`` pins the clock (a naive value is read as UTC), so tests repeat.
    """
    if instant is None:
        now = F.convert_timezone(None, F.lit(zone), F.current_timestamp())
    else:
        if instant.tzinfo is not None:
            instant = instant.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        now = F.convert_timezone(F.lit("UTC"), F.lit(zone), wall_clock(instant))
    return whole_seconds(now, rounded=True)
