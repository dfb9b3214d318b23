"""Date and time zone helpers for the jobs.

Extracts are partitioned by UTC date and lookups by India date. Logs use US Pacific time, and
campaigns launch on the Pacific date until late evening. Columns are `timestamp_ntz`, so results
do not depend on the system or session time zone.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

PACIFIC = "America/Los_Angeles"
INDIA = "Asia/Kolkata"
LATE_EVENING_HOUR = 21


def pacific_time(utc: Column) -> Column:
    """Convert a UTC timestamp to Pacific time, accounting for daylight saving time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(PACIFIC), utc)


def output_date(utc: Column) -> Column:
    """Convert a UTC timestamp to the India date used to partition lookups."""
    return F.convert_timezone(F.lit("UTC"), F.lit(INDIA), utc).cast("date")


def launch_date(utc: Column) -> Column:
    """Return the campaign launch date: the Pacific date before 21:00 Pacific, otherwise the India date."""
    pacific_ts = pacific_time(utc)
    return F.when(F.hour(pacific_ts) >= LATE_EVENING_HOUR, output_date(utc)).otherwise(
        pacific_ts.cast("date")
    )


def format_folder_date(day: Column) -> Column:
    """Format a date as `yyyy/MM/dd` for extract folder paths."""
    return F.replace(day.cast("date").cast("string"), F.lit("-"), F.lit("/"))


def day_array(days: Sequence[date]) -> Column:
    """Build a constant `array<date>` column from `days`."""
    return F.from_json(
        F.lit(json.dumps([day.isoformat() for day in days])), "array<string>"
    ).cast("array<date>")


def day_index(day: Column, days: Sequence[date]) -> Column:
    """Return the zero-based index of `day` in `days`. Indices are consecutive even across calendar gaps."""
    return (F.array_position(day_array(days), day) - 1).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference between two timestamps in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


@dataclass(frozen=True)
class RunDates:
    """Input, output and launch dates derived from a job's start time."""

    input_day: date
    output_date: date
    launch_date: date

    @classmethod
    def at(cls, instant: datetime, launch_override: date | None = None) -> RunDates:
        """Derive the run dates from a timezone-aware datetime, optionally overriding the launch date."""
        if not isinstance(instant, datetime) or instant.utcoffset() is None:
            raise ValueError(
                f"the instant must be a datetime with a time zone, got {instant!r}"
            )
        if launch_override is not None and type(launch_override) is not date:
            raise ValueError(f"the launch date must be a date, got {launch_override!r}")
        pacific_ts = instant.astimezone(ZoneInfo(PACIFIC))
        india_date = instant.astimezone(ZoneInfo(INDIA)).date()
        default_launch_date = (
            india_date if pacific_ts.hour >= LATE_EVENING_HOUR else pacific_ts.date()
        )
        return cls(
            instant.astimezone(timezone.utc).date(),
            india_date,
            launch_override or default_launch_date,
        )


def pacific_now() -> datetime:
    """Return the current Pacific time as a naive datetime, as recorded in the logs."""
    return datetime.now(ZoneInfo(PACIFIC)).replace(tzinfo=None)
