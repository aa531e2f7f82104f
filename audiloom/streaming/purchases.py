"""Commerce event streaming jobs. Late events count until their day closes; batch boundaries do not affect results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    struct,
    timestamp_add,
)

from audiloom.functions.days import as_date, as_day, floor_to_time_slot
from audiloom.functions.identity import device_id_type
from audiloom.operators.purchases import (
    REPEAT_PURCHASES,
    daily_purchase_counts,
    price_band_purchases,
    valid_purchases,
)
from audiloom.sources.folders import Folder
from audiloom.streaming.job import StreamJob
from audiloom.streaming.state import deduplicate_stream
from audiloom.streaming.tables import AppendTable, UpsertTable, TotalsTable


class PriceBandMembers(StreamJob):
    """Adds a device to a day's big-spender audience on its first purchase in the high price band."""

    source = "commerce_events"

    @staticmethod
    def table_in(folder: Folder) -> AppendTable:
        return AppendTable(
            folder / "members", "day string, scode string, scode_type string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return price_band_purchases(stream_df).select(
            "day", "scode", device_id_type(col("scode")).alias("scode_type")
        )

    def accumulate(self, prepared_df: DataFrame) -> DataFrame:
        return deduplicate_stream(prepared_df)


class RepeatBuyers(StreamJob):
    """Maintains daily purchase counts per device to identify each day's repeat buyers."""

    source = "commerce_events"

    def __init__(
        self, spark: SparkSession, folder: str, min_count: int = REPEAT_PURCHASES
    ):
        super().__init__(spark, folder)
        self._min_count = min_count

    @staticmethod
    def table_in(folder: Folder) -> AppendTable:
        return UpsertTable(
            folder / "counts",
            "day string, scode string, repeat_count bigint",
            ["repeat_count"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return valid_purchases(stream_df).select("day", "scode")

    def accumulate(self, prepared_df: DataFrame) -> DataFrame:
        return daily_purchase_counts(prepared_df)

    def result(self) -> DataFrame:
        return self.table.read().filter(col("repeat_count") >= self._min_count)


class EventTimeJob(StreamJob):
    """A job that assigns purchases to days by device-reported event time."""

    source = "commerce_events"

    def admit(self, stream_df: DataFrame, open_days: int) -> tuple[DataFrame, int]:
        """Prevent one device's clock skew from advancing the watermark past other devices' events.

        Accept events dated at most `open_days` after their ingestion day, and add that many days to the delay.
        """
        skew_days = datediff(col("event_time").cast("date"), as_date(col("day")))
        return stream_df.filter(skew_days <= open_days), 2 * open_days


class PurchaseBursts(EventTimeJob):
    """Sessionizes each device's purchases into bursts, with event-time gaps of at most `gap_minutes`.

    Purchases in the same time slot of that length always share a burst, so the job stores one row per device and
    slot, regardless of event volume. Adjacent slots are merged on read. A late purchase therefore updates a single
    row, but can still extend a burst or merge two.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 30,
        min_count: int = REPEAT_PURCHASES,
    ):
        super().__init__(spark, folder)
        self._gap_minutes = gap_minutes
        self._min_count = min_count
        self._span = {
            "first_time": F.min("first_time"),
            "last_time": F.max("last_time"),
            "purchases": F.sum("purchases"),
        }

    @staticmethod
    def table_in(folder: Folder) -> AppendTable:
        return UpsertTable(
            folder / "slots",
            "day string, scode string, slot timestamp_ntz, "
            "first_time timestamp_ntz, last_time timestamp_ntz, purchases bigint",
            ["first_time", "last_time", "purchases"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_time = col("event_time")
        spans_df = _get_purchases_by_event_day(stream_df).select(
            "day",
            "scode",
            floor_to_time_slot(event_time, self._gap_minutes).alias("slot"),
            event_time.alias("first_time"),
            event_time.alias("last_time"),
            lit(1).alias("purchases"),
        )
        return spans_df

    def accumulate(self, prepared_df: DataFrame) -> DataFrame:
        return self._joined(prepared_df, "day", "scode", "slot")

    def result(self) -> DataFrame:
        window = Window.partitionBy("scode").orderBy("slot")
        gap_cutoff = timestamp_add(
            "MINUTE", lit(self._gap_minutes), lag("last_time").over(window)
        )
        slots_df = self.table.read().withColumn(
            "after_gap", col("first_time") > gap_cutoff
        )
        bursts_df = self._joined(
            slots_df.withColumn("burst", count_if("after_gap").over(window)),
            "scode",
            "burst",
        )
        return bursts_df.filter(col("purchases") >= self._min_count).drop("burst")

    def _joined(self, spans_df: DataFrame, *keys: str) -> DataFrame:
        return spans_df.groupBy(*keys).agg(
            *(agg_expr.alias(name) for name, agg_expr in self._span.items())
        )


class AudienceConversions(EventTimeJob):
    """Counts purchases and buyers per audience and hour, for static `members` and events ingested since `first_day`.

    Redelivered events are deduplicated.
    """

    def __init__(
        self, spark: SparkSession, folder: str, members: DataFrame, first_day: str
    ):
        super().__init__(spark, folder)
        self._members = self.fixed_side(members.select("scode", "custom_segment"))
        self._first_day = first_day

    @staticmethod
    def table_in(folder: Folder) -> AppendTable:
        return TotalsTable(
            folder / "totals",
            "day string, custom_segment string, hour_start timestamp_ntz, purchases bigint, buyers bigint",
            ["purchases", "buyers"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _get_purchases_by_event_day(
            stream_df.filter(col("day") >= self._first_day)
        )

    def accumulate(self, prepared_df: DataFrame) -> DataFrame:
        """Explode each event into a purchase row and an hourly buyer row (null `purchase`), then deduplicate."""
        purchase = struct("event_time", "platform", "price", "received_on")
        hour_start = floor_to_time_slot(col("event_time"), minutes=60).alias(
            "hour_start"
        )
        purchase_or_null = explode(array(purchase, lit(None))).alias("purchase")
        return deduplicate_stream(
            prepared_df.select("day", "scode", hour_start, purchase_or_null)
        )

    def to_store(self, changes_df: DataFrame) -> DataFrame:
        count_exprs = (
            count("purchase").alias("purchases"),
            count_if(col("purchase").isNull()).alias("buyers"),
        )
        return (
            changes_df.groupBy("day", "scode", "hour_start")
            .agg(*count_exprs)
            .join(self._members, "scode")
            .groupBy("day", "custom_segment", "hour_start")
            .agg(F.sum("purchases").alias("purchases"), F.sum("buyers").alias("buyers"))
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("day")


def _get_purchases_by_event_day(events_df: DataFrame) -> DataFrame:
    """Return valid, timestamped purchases with the event day as `day` and the ingestion day as `received_on`."""
    purchases_df = valid_purchases(events_df).filter(col("event_time").isNotNull())
    return purchases_df.withColumnRenamed("day", "received_on").withColumn(
        "day", as_day(col("event_time").cast("date"))
    )
