"""Base class and shared helpers for streaming jobs."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from audiloom.operators.frames import persist_by_device
from audiloom.sources.folders import Folder
from audiloom.sources.schemas import INPUT_SCHEMAS
from audiloom.streaming.state import with_day_watermark, with_day_as_string
from audiloom.streaming.tables import AppendTable, RowFilter

log = logging.getLogger(__name__)

CHECKPOINT_DIR = "checkpoint"
COMPACTION_INTERVAL_SECONDS = 1800


def read_input_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving at `path`, using the input table's declared schema."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


class StreamJob(ABC):
    """A job that streams the input table `source` and stores its checkpoint and output `table` in `folder`.

    Restarting with the same directory resumes from the checkpoint without losing or duplicating rows. A micro-batch
    looks up only its own keys in the state store and never reads the table, so its cost is independent of table size.
    The `screen` filter is applied before rows reach the state store, and again before they are written.
    """

    source: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.table = self.table_in(self.folder)
        self.screen: RowFilter = lambda df: df
        self._fixed_sides: list[DataFrame] = []

    @staticmethod
    @abstractmethod
    def table_in(folder: Folder) -> AppendTable:
        """Return this job type's output table in `folder`."""

    @classmethod
    def erase(cls, folder: Folder, devices_df: DataFrame) -> list[str]:
        """Erase devices from the committed batches of the job in `folder`, and return the superseded directories.

        An uncommitted batch is skipped because the job may rewrite it. Rerun the erasure once it is committed.
        """
        committed_ids = (
            int(name)
            for name in (folder / CHECKPOINT_DIR / "commits").names("")
            if name.isdigit()
        )
        return cls.table_in(folder).erase(devices_df, max(committed_ids, default=-1))

    def fixed_side(self, df: DataFrame) -> DataFrame:
        """Persist the static side of a per-batch join on `scode` until `release`. Lost partitions are recomputed."""
        self._fixed_sides.append(persist_by_device(df))
        self._fixed_sides[-1].count()
        return self._fixed_sides[-1]

    def release(self) -> None:
        """Unpersist the job's cached DataFrames. The job still works afterwards, but more slowly."""
        while self._fixed_sides:
            self._fixed_sides.pop().unpersist()

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        open_days: int | None = None,
    ) -> StreamingQuery:
        """Trigger a micro-batch every `interval`, such as '5 minutes'. If omitted, process available data and stop.

        By default there is no watermark, so late rows always count and state is unbounded. With `open_days`, a day
        closes once a row that many days newer arrives: its state is evicted, its results remain, and its late rows
        are dropped. The value can change on restart, but a checkpoint must be used either always or never with it.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_path = (self.folder / CHECKPOINT_DIR).path
        writer = (
            self._changes(stream_df, open_days)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def run(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        open_days: int | None = None,
    ) -> None:
        """Call `start` and await termination, compacting the table periodically and once more when the query ends."""
        query, terminated, last_reported_id = (
            self.start(stream_df, interval, open_days),
            False,
            -1,
        )
        while not terminated:
            terminated = query.awaitTermination(COMPACTION_INTERVAL_SECONDS)
            self.table.compact(self.screen)
            if batch_ids := [
                batch_id
                for batch_id in get_batches_with_late_rows(query)
                if batch_id > last_reported_id
            ]:
                log.warning(
                    "batches %s of %s brought rows for closed days, which do not count",
                    batch_ids,
                    self.folder.path,
                )
                last_reported_id = batch_ids[-1]

    def admit(self, stream_df: DataFrame, open_days: int) -> tuple[DataFrame, int]:
        """Return the rows allowed to advance the watermark, and its delay in days. Only used with `open_days`."""
        return stream_df, open_days

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateless transformations to the input stream."""

    @abstractmethod
    def accumulate(self, prepared_df: DataFrame) -> DataFrame:
        """Apply the stateful transformations, returning a stream of the keys that each batch inserts or updates."""

    def to_store(self, changes_df: DataFrame) -> DataFrame:
        """Convert one micro-batch of changes into the rows to write to the output table."""
        return changes_df

    def result(self) -> DataFrame:
        """Read the current result from the job's output table."""
        return self.table.read()

    def _changes(self, stream_df: DataFrame, open_days: int | None) -> DataFrame:
        if open_days is None:
            return self.accumulate(self.screen(self.prepare(stream_df)))
        if open_days < 1:
            raise ValueError("at least the newest day must stay open")
        accepted_df, delay_days = self.admit(stream_df, open_days)
        return with_day_as_string(
            self.accumulate(
                with_day_watermark(self.screen(self.prepare(accepted_df)), delay_days)
            )
        )

    def _store(self, changes_df: DataFrame, batch_id: int) -> None:
        # State is committed only if every partition is read, and a join with an empty side would skip some.
        changes_df.persist().count()
        try:
            self.table.write(self.to_store(self.screen(changes_df)), batch_id)
        finally:
            changes_df.unpersist()


def get_batches_with_late_rows(query: StreamingQuery) -> list[int]:
    """Return the IDs of the query's recent batches in which the watermark dropped rows."""
    return [
        progress["batchId"]
        for progress in query.recentProgress
        if any(
            state["numRowsDroppedByWatermark"] for state in progress["stateOperators"]
        )
    ]
