"""Wall-clock date and time helpers, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstand.schema import DROPOFF, EPOCH, PICKUP

SECONDS_PER_DAY = 86_400


def month_of(dt: date) -> int:
    """Return the YYYYMM key of a date or datetime."""
    return dt.year * 100 + dt.month


def month_range(first: int, last: int) -> list[int]:
    """Return every YYYYMM key from `first` to `last` inclusive."""
    for month in (first, last):
        if not (1 <= month % 100 <= 12 and 1 <= month // 100 <= 9999):
            raise ValueError(f"{month} is not a month in the form YYYYMM.")
    return [month for month in range(first, last + 1) if 1 <= month % 100 <= 12]


def month_key(col_name: str = PICKUP) -> Column:
    """Return the YYYYMM key of a date or timestamp column."""
    return F.expr(f"year({col_name}) * 100 + month({col_name})")


def month_start(col_name: str = PICKUP) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(col_name, "month")


def day_of_week(col_name: str = PICKUP) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.expr(f"weekday({col_name}) + 1")


def epoch_seconds(col_name: str) -> Column:
    """Convert a conformed timestamp to wall-clock seconds since 1970, for differences and bucketing."""
    return F.expr(f"unix_timestamp({col_name})")


def from_epoch_seconds(col_name: str) -> Column:
    """Convert the output of `epoch_seconds` back to a timestamp."""
    return F.expr(f"{EPOCH} + CAST({col_name} AS INTERVAL SECOND)")


def duration_seconds() -> Column:
    """Return the seconds from pickup to dropoff for a conformed trip."""
    return epoch_seconds(DROPOFF) - epoch_seconds(PICKUP)


@dataclass(frozen=True)
class Period:
    """A pickup time range from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"A period must start before it ends: {self.start} to {self.end}."
            )

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return (self.end - timedelta(microseconds=1)).date()

    def holds_pickup(self) -> Column:
        """Match pickups in the period. Compares the bare column with literals for Parquet predicate pushdown."""
        return F.expr(
            f"{PICKUP} >= TIMESTAMP_NTZ '{self.start}' AND {PICKUP} < TIMESTAMP_NTZ '{self.end}'"
        )

    def holds_month(self, col_name: str) -> Column:
        """Match the YYYYMM keys that overlap the period."""
        return F.col(col_name).between(
            month_of(self.first_day), month_of(self.last_day)
        )


# Default reporting period.
REPORT_PERIOD = Period(datetime(2019, 1, 1), datetime(2024, 1, 1))
