"""Calendar helpers.

The jobs are evaluated "as of" a wall-clock instant such as 2026-03-08 12:00.
All day arithmetic is done on dates and whole seconds, so no result depends
on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.date(1970, 1, 1)


@dataclass(frozen=True)
class AsOf:
    """The instant a report is made for, as a naive wall-clock time."""

    instant: dt.datetime

    @classmethod
    def parse(cls, value: "AsOf | dt.datetime | dt.date | str") -> "AsOf":
        if isinstance(value, AsOf):
            return value
        if isinstance(value, dt.datetime):
            return cls(value.replace(tzinfo=None))
        if isinstance(value, dt.date):
            return cls(dt.datetime(value.year, value.month, value.day))
        return cls(dt.datetime.fromisoformat(str(value)).replace(tzinfo=None))

    @property
    def day(self) -> dt.date:
        """D: the calendar date of the instant."""
        return self.instant.date()

    @property
    def at_midnight(self) -> bool:
        return self.instant.time() == dt.time(0)

    @property
    def seconds_into_day(self) -> int:
        t = self.instant.time()
        return t.hour * 3600 + t.minute * 60 + t.second

    def day_lit(self) -> Column:
        return F.lit(self.day)

    def window_start(self, days: int = 7) -> dt.date:
        """First sale date of the last ``days`` days.

        Sales dated on or after ``as_of - days`` count.  A date is midnight,
        so with a time of day the cutoff moves one date later.
        """
        back = days if self.at_midnight else days - 1
        return self.day - dt.timedelta(days=back)


def days_until_expiry(expiry: Column, as_of: AsOf) -> Column:
    """Whole days from the instant to the expiry date, floored.

    After midnight, goods expiring tomorrow have 0 days left and goods
    expiring today have -1.
    """
    shift = 0 if as_of.at_midnight else 1
    return F.datediff(expiry, as_of.day_lit()) - F.lit(shift)


def day_of_week(date: Column) -> Column:
    """Weekday number, Monday 0 to Sunday 6."""
    return F.weekday(date)


def is_weekend(date: Column) -> Column:
    """1 for Saturday or Sunday, else 0."""
    return F.when(F.weekday(date) >= 5, F.lit(1)).otherwise(F.lit(0))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def order_deadline(as_of: AsOf, days: Column) -> Column:
    """Date of ``as_of + days`` for a non-negative number of days with one decimal.

    ``days`` is turned into whole tenths of a day (8,640 s each) so the
    addition is exact integer arithmetic.
    """
    tenths = F.rint(days * F.lit(10.0)).cast("long")
    start = (as_of.day - _EPOCH).days * 86_400 + as_of.seconds_into_day
    seconds = F.lit(start) + tenths * F.lit(8_640)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))
