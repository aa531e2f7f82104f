"""Stateful streaming helpers: deduplication across micro-batches and day-level watermarks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_from_unix_date,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

from audiloom.functions.days import as_date, as_day

SECONDS_PER_DAY = 86_400


def batch_time() -> Column:
    """Return the timestamp that identifies a batch. In a stream, this is its start time, checkpointed for replay."""
    return current_timestamp()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Nulls compare equal.

    Unlike `dropDuplicates`, this aggregates partially before the shuffle, so heavily duplicated rows are cheap.
    """
    first = F.min("batch_time")
    last = F.max("batch_time")
    flagged_df = (
        df.withColumn("batch_time", batch_time())
        .groupBy(*df.columns)
        .agg((first == last).alias("is_new"))
    )
    return flagged_df.filter("is_new").drop("is_new")


def with_day_watermark(df: DataFrame, watermark_days: int) -> DataFrame:
    """Convert `day` to a watermarked event time, so state keyed by it covers only the latest `watermark_days` days.

    The event time is midnight UTC, regardless of the session time zone. Rows with an invalid day are dropped.
    """
    epoch_day = unix_date(as_date(col("day"))).cast("long")
    timestamped_df = df.withColumn(
        "day", timestamp_seconds(epoch_day * SECONDS_PER_DAY)
    )
    return timestamped_df.filter(col("day").isNotNull()).withWatermark(
        "day", f"{watermark_days} days"
    )


def with_day_as_string(df: DataFrame) -> DataFrame:
    """Convert `day` back to a string after `with_day_watermark`."""
    epoch_day = (unix_seconds("day") / SECONDS_PER_DAY).cast("int")
    return df.withColumn("day", as_day(date_from_unix_date(epoch_day)))
