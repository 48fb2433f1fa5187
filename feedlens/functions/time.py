"""Time windows and local-time parts, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default end of the event data and the split lengths in days.
DEFAULT_END = datetime(2024, 5, 1, tzinfo=timezone.utc)
TRAIN_DAYS = 30
TEST_DAYS = 3


def ts_literal(moment: datetime) -> Column:
    """A timestamp literal for an aware datetime, exact to the microsecond."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (moment - epoch) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


@dataclass(frozen=True)
class TimeWindow:
    """A closed interval ``start <= ts <= end`` of event time."""

    start: datetime
    end: datetime

    def contains(self, ts: Column) -> Column:
        return (ts >= ts_literal(self.start)) & (ts <= ts_literal(self.end))

    @staticmethod
    def ending(end: datetime, days: float) -> "TimeWindow":
        return TimeWindow(end - timedelta(days=days), end)


@dataclass(frozen=True)
class SplitWindows:
    """Training and test windows that end at one moment.

    Train is ``[end - train_days - test_days, end - test_days]`` and test is
    ``[end - test_days, end]``; an event exactly at the split moment is in both.
    """

    end: datetime = DEFAULT_END
    train_days: float = TRAIN_DAYS
    test_days: float = TEST_DAYS

    @property
    def train(self) -> TimeWindow:
        split = self.end - timedelta(days=self.test_days)
        return TimeWindow.ending(split, self.train_days)

    @property
    def test(self) -> TimeWindow:
        return TimeWindow.ending(self.end, self.test_days)

    def window(self, split: str) -> TimeWindow:
        return self.train if split == "train" else self.test


def local_seconds(ts: Column, offset_minutes: int) -> Column:
    """Seconds since the epoch on a fixed-offset local clock."""
    return F.unix_seconds(ts) + F.lit(offset_minutes * 60)


def local_hour(ts: Column, offset_minutes: int) -> Column:
    return F.floor(F.pmod(local_seconds(ts, offset_minutes), F.lit(86400)) / 3600).cast("int")


def local_weekday(ts: Column, offset_minutes: int) -> Column:
    """Day of week on the local clock, Sunday = 1 through Saturday = 7."""
    days = F.floor(local_seconds(ts, offset_minutes) / 86400)
    # 1970-01-01 was a Thursday, weekday 5.
    return (F.pmod(days + 4, F.lit(7)) + 1).cast("int")
