"""The reporting calendar.

A reporting week runs from Monday 00:00:00 UTC to the next Monday 00:00:00 UTC.
Weeks are named by their Monday (``yyyymmdd`` keys) and closed by their Sunday.

Two kinds of helpers live here:

* ``RunWeek`` / ``parse_run_date`` work on a run date given as text, the way a
  scheduled job receives it; they produce Python values that become literals in
  a plan (so filters on them reach the Parquet scan).
* The Column functions assign whole tables to weeks inside a plan, so a single
  Spark job can compute any number of weeks.  All of them are session-time-zone
  independent.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case English day names and their position in the reporting week.
DAY_NAMES = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------
# Run-date parameters
# --------------------------------------------------------------------------


def parse_run_date(ds: str | dt.date) -> dt.date:
    """Parse a run date written year-month-day with dashes.

    Zero padding is optional (``2021-3-5`` is accepted); an impossible date
    such as ``2021-02-30`` raises ``ValueError``.
    """
    if isinstance(ds, dt.datetime):
        return ds.date()
    if isinstance(ds, dt.date):
        return ds
    return dt.datetime.strptime(ds, "%Y-%m-%d").date()


def week_monday(d: str | dt.date) -> dt.date:
    """The Monday on or before ``d``."""
    day = parse_run_date(d)
    return day - dt.timedelta(days=day.weekday())


def weekday_index(day: str) -> int:
    """Position of a lower-case day name in the week: monday is 0, sunday 6.

    Any other spelling, including ``Monday``, raises ``KeyError``.
    """
    try:
        return DAY_NAMES.index(day)
    except ValueError:
        raise KeyError(day) from None


def utc_instant(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day``, as an aware datetime."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def _key(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


def _ts_text(day: dt.date) -> str:
    return day.strftime("%Y-%m-%d 00:00:00 UTC")


@dataclass(frozen=True)
class RunWeek:
    """The reporting week of a run date."""

    monday: dt.date

    @classmethod
    def of(cls, ds: str | dt.date) -> "RunWeek":
        return cls(week_monday(ds))

    @property
    def sunday(self) -> dt.date:
        return self.monday + dt.timedelta(days=6)

    @property
    def next_monday(self) -> dt.date:
        return self.monday + dt.timedelta(days=7)

    @property
    def start_key(self) -> str:
        """The Monday as ``yyyymmdd``."""
        return _key(self.monday)

    @property
    def end_key(self) -> str:
        """The Sunday as ``yyyymmdd``."""
        return _key(self.sunday)

    @property
    def start_timestamp(self) -> str:
        """Monday midnight, the inclusive bound, as ``yyyy-mm-dd 00:00:00 UTC``."""
        return _ts_text(self.monday)

    @property
    def end_timestamp(self) -> str:
        """Next Monday midnight, the exclusive bound, in the same form."""
        return _ts_text(self.next_monday)

    @property
    def start_instant(self) -> dt.datetime:
        return utc_instant(self.monday)

    @property
    def end_instant(self) -> dt.datetime:
        return utc_instant(self.next_monday)

    def day(self, name: str) -> dt.date:
        """The named day of this week (which may precede the run date)."""
        return self.monday + dt.timedelta(days=weekday_index(name))

    def day_key(self, name: str) -> str:
        """The named day of this week as ``yyyymmdd``."""
        return _key(self.day(name))


def week_bounds(ds: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC bounds ``[Monday 00:00, next Monday 00:00)`` of ds's week."""
    w = RunWeek.of(ds)
    return w.start_instant, w.end_instant


def weeks_touching(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Mondays of every week holding at least one day from start to end."""
    first, last = week_monday(start), week_monday(end)
    if parse_run_date(start) > parse_run_date(end):
        raise ValueError(f"start {start} is after end {end}")
    n = (last - first).days // 7
    return [first + dt.timedelta(days=7 * i) for i in range(n + 1)]


# --------------------------------------------------------------------------
# Column expressions
# --------------------------------------------------------------------------


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    day = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def week_start(day: Column | str) -> Column:
    """Monday on or before a date."""
    return F.trunc(_col(day), "week")


def week_start_key(day: Column | str) -> Column:
    """The week's Monday as ``yyyymmdd`` text."""
    return F.date_format(week_start(day), "yyyyMMdd")


def week_end_key(day: Column | str) -> Column:
    """The week's Sunday as ``yyyymmdd`` text."""
    return F.date_format(F.date_add(week_start(day), 6), "yyyyMMdd")


def week_start_timestamp(day: Column | str) -> Column:
    """Monday midnight as ``yyyy-mm-dd 00:00:00 UTC`` text."""
    return F.concat(F.date_format(week_start(day), "yyyy-MM-dd"), F.lit(" 00:00:00 UTC"))


def week_end_timestamp(day: Column | str) -> Column:
    """Next Monday midnight (exclusive bound) as ``yyyy-mm-dd 00:00:00 UTC`` text."""
    return F.concat(F.date_format(F.date_add(week_start(day), 7), "yyyy-MM-dd"), F.lit(" 00:00:00 UTC"))


def weekday_position(day: Column | str) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(_col(day))


def weekday_name(day: Column | str) -> Column:
    """Lower-case English day name of a date."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), weekday_position(day) + 1)


def day_name_index(name: Column | str) -> Column:
    """Position of a lower-case day-name column; an unknown name fails the job."""
    name = _col(name)
    lookup = F.create_map(*[x for i, n in enumerate(DAY_NAMES) for x in (F.lit(n), F.lit(i))])
    return F.coalesce(
        F.element_at(lookup, name),
        F.raise_error(F.concat(F.lit("unknown day name: "), F.coalesce(name, F.lit("NULL")))),
    ).cast("int")


def weekday_date_key(day: Column | str, name: Column | str) -> Column:
    """The named day of ``day``'s week as ``yyyymmdd``."""
    return F.date_format(F.date_add(week_start(day), day_name_index(name)), "yyyyMMdd")
