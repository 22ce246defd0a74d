"""Column expressions over run days, run times and batch labels.

Days are ``YYYY-MM-DD`` strings in UTC. The session time zone is UTC (see
``linktrail.session``), so date arithmetic on timestamps is UTC arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"
# Layout of a batch label's time part: year, month, day, hour, minute, second.
LABEL_TIME_FORMAT = "yyyy-MM-dd-HH-mm-ss"
# Time part used for a back-dated run's label.
BACKDATED_SUFFIX = "-23-59-59-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(day) -> Column:
    """The date a day string names, or NULL unless it is exactly ``dddd-dd-dd``
    and a real calendar date."""
    d = _col(day)
    parsed = F.try_to_date(d, DAY_FORMAT)
    ok = d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.date_format(parsed, DAY_FORMAT) == d)
    return F.when(ok, parsed)


def yesterday(run_ts) -> Column:
    """The UTC day before ``run_ts`` as ``YYYY-MM-DD``."""
    return F.date_format(F.date_sub(F.to_date(_col(run_ts)), 1), DAY_FORMAT)


def default_day(first_day, run_ts) -> Column:
    """The day a daily run covers: ``first_day`` as given, else yesterday."""
    return F.coalesce(_col(first_day), yesterday(run_ts))


def day_start(day) -> Column:
    """00:00:00 UTC of a day string, as a timestamp."""
    return F.to_timestamp(_col(day), DAY_FORMAT)


def run_start(day) -> Column:
    """When the default run of a day starts: the next day at 00:00:00 UTC."""
    return day_start(day) + F.expr("INTERVAL 1 DAY")


def batch_label(day, run_ts, link_count) -> Column:
    """``<run_ts as YYYY-MM-DD-HH-MM-SS>-<count>`` for a run of yesterday,
    else ``<day>-23-59-59-<count>``."""
    d, ts, n = _col(day), _col(run_ts), _col(link_count).cast("string")
    return F.when(d == yesterday(ts), F.concat(F.date_format(ts, LABEL_TIME_FORMAT), F.lit("-"), n)).otherwise(
        F.concat(d, F.lit(BACKDATED_SUFFIX), n)
    )
