"""Date helpers for the tables' `yyyyMMdd` strings, which sort chronologically and allow partition pruning."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    col,
    date_format,
    datediff,
    floor,
    hour,
    lit,
    minute,
    timestamp_add,
    try_to_date,
    when,
)

DAY_FORMAT = "yyyyMMdd"
DAYS_PER_WORD = 63


def parse_day(day: str) -> date:
    """Parse a `yyyyMMdd` string, raising ValueError unless it is a valid eight-digit date."""
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{8}", day):
        raise ValueError(f"{day!r} is not a {DAY_FORMAT} date")
    try:
        return date(int(day[:4]), int(day[4:6]), int(day[6:]))
    except ValueError as error:
        raise ValueError(f"{day!r} is not a {DAY_FORMAT} date: {error}") from None


def shift_day(day: str, offset: int) -> str:
    """Add `offset` calendar days to `day`. The offset may be negative."""
    return (parse_day(day) + timedelta(days=offset)).isoformat().replace("-", "")


def day_range(first_day: str, last_day: str) -> list[str]:
    """Return every day from `first_day` to `last_day`, inclusive."""
    span = (parse_day(last_day) - parse_day(first_day)).days
    if span < 0:
        raise ValueError(f"the first day {first_day} is after the last day {last_day}")
    return [shift_day(first_day, offset) for offset in range(span + 1)]


def in_lookback_window(last_day: str, num_days: int) -> Column:
    """Check whether the `day` column is in the window of `num_days` days ending on `last_day`, inclusive."""
    if num_days < 1:
        raise ValueError("a period needs at least one day")
    return col("day").between(shift_day(last_day, 1 - num_days), last_day)


def day_bitset(day: Column, days: Sequence[str | None]) -> Column:
    """Build a bitset in which bit i is set if `day` equals `days[i]`. `days` may contain duplicates.

    The bitset is an array with one bigint per `DAYS_PER_WORD` days.
    """
    num_words = math.ceil(len(days) / DAYS_PER_WORD)
    bitsets_by_day = defaultdict(lambda: [0] * num_words)
    for index, day_key in enumerate(days):
        bitsets_by_day[day_key][index // DAYS_PER_WORD] += 1 << index % DAYS_PER_WORD
    cases = (
        when(day == day_key, lit(bitset)) for day_key, bitset in bitsets_by_day.items()
    )
    return coalesce(*cases, lit([0] * num_words)).cast("array<bigint>")


def has_day(bitset: Column, index: int) -> Column:
    """Check whether bit `index` is set in a bitset built by `day_bitset`."""
    return bit_get(bitset[index // DAYS_PER_WORD], lit(index % DAYS_PER_WORD)) == 1


def as_date(day: Column) -> Column:
    """Convert a `yyyyMMdd` string column to a date, returning null if it is invalid."""
    return try_to_date(day, DAY_FORMAT)


def as_day(calendar_date: Column) -> Column:
    """Format a date column as a `yyyyMMdd` string."""
    return date_format(calendar_date, DAY_FORMAT)


def days_until(day: Column, run_date: str) -> Column:
    """Return the number of calendar days from `day` to `run_date`, negative if `day` is later."""
    return datediff(lit(parse_day(run_date)), as_date(day))


def floor_to_time_slot(timestamp: Column, minutes: int) -> Column:
    """Round a `timestamp_ntz` down to the start of its slot. Slots last `minutes` and restart at midnight.

    Unlike `date_trunc`, this is unaffected by the session time zone and its DST transitions.
    """
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    return timestamp_add(
        "MINUTE",
        floor(minute_of_day / minutes) * minutes,
        timestamp.cast("date").cast("timestamp_ntz"),
    )
