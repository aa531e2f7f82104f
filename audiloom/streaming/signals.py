"""Streaming jobs for activity and locations. Results are independent of arrival order and micro-batch boundaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    size,
    stack,
    struct,
)

from audiloom.functions.codes import sorted_distinct_codes, collect_codes, string_array
from audiloom.functions.identity import device_id_type, is_eligible
from audiloom.operators.frames import broadcast_if_small
from audiloom.operators.rules import RuleMatcher
from audiloom.operators.signals import (
    activity_codes,
    code_translations,
    location_codes,
    translated_signals,
)
from audiloom.session import get_shuffle_partitions
from audiloom.sources.folders import Folder
from audiloom.sources.scratch import materialize
from audiloom.streaming.job import StreamJob
from audiloom.streaming.state import batch_time, deduplicate_stream
from audiloom.streaming.tables import AppendTable, UpsertTable


class ActivityJob(StreamJob):
    """Base job that maps the browsing activity of eligible devices to category and brand segments."""

    source = "activity"

    def __init__(self, spark: SparkSession, folder: str, dictionary: DataFrame):
        super().__init__(spark, folder)
        self._dictionary = dictionary
        # Spark re-evaluates the static side of a join for every micro-batch, so materialize and size it once here.
        self._translations = broadcast_if_small(
            materialize(code_translations(dictionary), "code-translations")
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        codes = activity_codes(source_df.filter(is_eligible(col("deviceid"))))
        return translated_signals(codes, self._dictionary, self._translations).select(
            "day", "scode", "segment"
        )


class ActivityProfiles(ActivityJob):
    """Maintains each device's segments per day, including rows that the daily batch run misses."""

    @staticmethod
    def table_in(folder: Folder) -> AppendTable:
        return UpsertTable(
            folder / "lists",
            "day string, scode string, segment_list array<string>",
            ["segment_list"],
        )

    def accumulate(self, prepared_df: DataFrame) -> DataFrame:
        signals = prepared_df.filter(col("segment").isNotNull())
        return signals.groupBy("day", "scode").agg(
            collect_codes(col("segment")).alias("segment_list")
        )

    def result(self) -> DataFrame:
        return self.table.read().withColumn("scode_type", device_id_type(col("scode")))


class RuleMembers(ActivityJob):
    """Matches devices against code-list rules as their activity arrives, and stores each membership once.

    Rules are evaluated on a device's activity for one day, accumulated across batches, plus its codes in
    `static_profiles`: (scode, segment_list) rows from non-streaming sources. A membership is emitted in the batch
    that first satisfies the rule, so a rule added on restart is not backfilled for earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: DataFrame,
        static_profiles: DataFrame,
        rules: DataFrame,
    ):
        super().__init__(spark, folder, dictionary)
        self._standing = self.fixed_side(
            static_profiles.select("scode", col("segment_list").alias("standing"))
        )
        self._matcher = RuleMatcher(rules)

    @staticmethod
    def table_in(folder: Folder) -> AppendTable:
        return AppendTable(
            folder / "members", "day string, scode string, custom_segment string"
        )

    def accumulate(self, prepared_df: DataFrame) -> DataFrame:
        """Return devices with a new segment, and their day's signals with (`seen`) and without (`before`) this batch."""
        new_signals = prepared_df.dropDuplicates().withColumn(
            "signal", struct("segment", batch_time().alias("time"))
        )
        devices = new_signals.groupBy("day", "scode").agg(
            collect_list("signal").alias("seen")
        )
        return devices.withColumn(
            "before", F.filter("seen", lambda signal: signal["time"] != batch_time())
        )

    def to_store(self, batch_df: DataFrame) -> DataFrame:
        """Return the memberships that are new in this batch: those that match `seen` but not `before`.

        Both signal lists are matched in one pass, and the comparison reuses the join's partitioning by device.
        """
        devices = batch_df.join(self._standing, "scode", "left")
        stacked = stack(lit(2), lit(False), "before", lit(True), "seen").alias(
            "with_batch", "signals"
        )
        snapshots = devices.select("day", "scode", "standing", stacked).filter(
            size("signals") > 0
        )
        codes = sorted_distinct_codes(
            concat(col("signals")["segment"], coalesce("standing", string_array([])))
        )
        matches = self._matcher.matches(
            snapshots.select("day", "scode", "with_batch", codes.alias("segment_list"))
        )
        # Partition by day first so that the table writer does not need an extra sort.
        window = Window.partitionBy("day", "scode", "custom_segment").orderBy(
            "with_batch"
        )
        first_matches = matches.withColumn("place", row_number().over(window)).filter(
            col("place") == 1
        )
        return first_matches.filter("with_batch").select(
            "day", "scode", "custom_segment"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Partition and sort the batch like the static side, so no task has to sort both devices and their matches.
        sorted_df = batch_df.repartition(
            get_shuffle_partitions(self.spark), "scode"
        ).sortWithinPartitions("scode")
        super()._store(sorted_df, batch_id)


class LatestLocations(StreamJob):
    """Maintains the home and work segments of the latest snapshot up to `as_of`. Snapshots may span batches."""

    source = "locations"

    def __init__(self, spark: SparkSession, folder: str, as_of: str | None = None):
        super().__init__(spark, folder)
        self._as_of = as_of

    @staticmethod
    def table_in(folder: Folder) -> AppendTable:
        return AppendTable(
            folder / "segments", "scode string, segment string, day string"
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        filtered_df = (
            source_df
            if self._as_of is None
            else source_df.filter(col("day") <= self._as_of)
        )
        # Keep rows without an id or an address, because they may be the only rows of a newer snapshot.
        return location_codes(filtered_df).select(
            "scode", col("code").alias("segment"), "day"
        )

    def accumulate(self, prepared_df: DataFrame) -> DataFrame:
        return deduplicate_stream(prepared_df)

    def to_store(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(col("day") >= max(self.table.days(), default=""))

    def result(self) -> DataFrame:
        return self.table.read(self.table.days()[-1:]).dropna()
