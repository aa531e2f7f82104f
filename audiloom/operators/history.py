"""Day-to-day change tracking for profiles.

History is computed from holdings: (scode, segment, runs) rows, where bit i of `runs` is set if the device had
the code on the i-th run date. The exposed signals for those dates already have this schema, and
`read_holdings` converts published profiles to it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_or,
    col,
    concat,
    element_at,
    explode,
    greatest,
    least,
    lit,
    max_by,
    position,
    reverse,
    rpad,
    sequence,
    size,
    struct,
    substring,
    when,
)

from audiloom.functions.codes import string_array
from audiloom.functions.days import DAYS_PER_WORD, day_bitset, day_range
from audiloom.operators.profiles import collect_run_codes, held_codes


def read_holdings(profiles: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    """Return the holdings in a profile table for the given run dates."""
    run_profiles = profiles.filter(col("day").isin(*run_dates))
    return held_codes(
        run_profiles.withColumn("runs", day_bitset(col("day"), run_dates))
    )


def diff_profiles(holdings: DataFrame) -> DataFrame:
    """Return (scode, change, added, removed) for devices whose codes differ between the holdings' two run dates."""
    device_codes = holdings.groupBy("scode").agg(
        collect_run_codes(0).alias("old"), collect_run_codes(1).alias("new")
    )
    return device_codes.filter(col("old") != col("new")).select(
        "scode",
        when(size("old") == 0, "new")
        .when(size("new") == 0, "gone")
        .otherwise("changed")
        .alias("change"),
        array_except("new", "old").alias("added"),
        array_except("old", "new").alias("removed"),
    )


def segment_periods(holdings: DataFrame, first_date: str, last_date: str) -> DataFrame:
    """Collapse holdings on consecutive run dates into SCD Type 2 validity periods per device and code."""
    run_dates = day_range(first_date, last_date)
    date_array = string_array(run_dates)
    words = (
        bit_or(col("runs")[index])
        for index in range(math.ceil(len(run_dates) / DAYS_PER_WORD))
    )
    # One bit per date in ascending order, zero-padded at both ends so each period starts at '01' and ends at '10'.
    day_bits = concat(
        lit("0"),
        *(rpad(reverse(F.bin(word)), DAYS_PER_WORD, "0") for word in words),
        lit("0")
    )
    start = col("start")
    valid_from = element_at(date_array, start).alias("valid_from")
    valid_to = element_at(date_array, position(lit("10"), "calendar", start) - 1).alias(
        "valid_to"
    )
    return (
        holdings.groupBy("scode", "segment")
        .agg(day_bits.alias("calendar"))
        .withColumn("start", explode(sequence(lit(1), lit(len(run_dates)))))
        .filter(substring("calendar", start, 2) == "01")
        .select("scode", "segment", valid_from, valid_to)
        .withColumn("is_current", col("valid_to") == last_date)
    )


def merge_current_profiles(current: DataFrame, profiles: DataFrame) -> DataFrame:
    """Upsert daily profiles into a table of each device's latest profile, tracking `first_day` and `last_day`.

    The latest day takes precedence, so days can be replayed or arrive out of order. Ties go to the incoming
    profile, so reprocessing a day corrects the table. A table bucketed by `scode` is not shuffled.
    """
    profile = struct("segment_list", "scode_type")
    updates = profiles.groupBy("scode").agg(
        max_by(profile, "day").alias("arrived"),
        F.min("day").alias("earliest"),
        F.max("day").alias("latest"),
    )
    last_day = greatest("last_day", "latest")
    merged = current.join(updates, "scode", "full").select(
        "scode",
        when(col("latest") == last_day, col("arrived"))
        .otherwise(profile)
        .alias("newest"),
        least("first_day", "earliest").alias("first_day"),
        last_day.alias("last_day"),
    )
    return merged.select("scode", "newest.*", "first_day", "last_day")
