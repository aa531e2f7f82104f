"""Sink tables that micro-batches write their changes to but never read.

Job state lives in Spark's state store, where a batch looks it up by key. These tables only hold the output.
Each batch writes to `day=<day>/generation=0/batch=<id>`, so a replay after a failure is idempotent: it overwrites the
same partitions with the same rows. Batches are merged on read. To limit the file count, `compact` merges all batches
up to some n into `batch=<n>` of a new generation, and `erase` does the same to delete devices. Both may run
concurrently with the stream.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from audiloom.sources.folders import Folder
from audiloom.sources.literals import create_local_df

DAY_PREFIX = "day="
GENERATION_PREFIX = "generation="
BATCH_PREFIX = "batch="
CLAIMED_MARKER = "_CLAIMED"
MERGED_MARKER = "_MERGED"
BATCHES_PER_GENERATION = 8

RowFilter = Callable[[DataFrame], DataFrame]


class AppendTable:
    """A table partitioned by `day`, to which each batch appends rows."""

    def __init__(self, folder: Folder, schema: str):
        self._folder = folder
        self._stored_schema = f"{schema}, generation bigint, batch bigint"
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._own_batches: set[int] = set()
        self._own_generations: set[Folder] = set()

    def days(self) -> list[str]:
        """Return the days that have data, in ascending order."""
        return list(self._day_folders())

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current rows for the given days (default: all)."""
        return self._current(self.history(days))

    def history(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the stored rows and their `batch` for the given days (default: all), without listing other days."""
        return self._read_parts(
            batch_dir
            for day_dir in self._day_folders(days).values()
            for batch_dir in _list_live_dirs(day_dir).values()
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        # Rebalancing writes one file for a day with a few late rows, and splits a large day across tasks.
        output_df = df.select(
            *self._columns, lit(0).alias("generation"), lit(batch_id).alias("batch")
        )
        writer = output_df.hint("rebalance", "day").write.partitionBy(
            "day", "generation", "batch"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._folder.path
        )
        self._own_batches.add(batch_id)

    def compact(self, row_filter: RowFilter = lambda df: df) -> None:
        """Merge every day of `BATCHES_PER_GENERATION` parts, but for its last batch, which may yet be replayed.

        Rows with a device id pass through `screen`, so that a merge cannot undo an erasure that runs beside it.
        """
        for day_dir in self._day_folders().values():
            if len(live_dirs := _list_live_dirs(day_dir)) >= BATCHES_PER_GENERATION:
                # Directories replaced by this compaction are retained until the next one, for in-flight readers.
                already_superseded = _list_superseded_dirs(day_dir)
                self._merge(day_dir, max(live_dirs) - 1, row_filter)
                self._remove_own(day_dir, already_superseded)

    def erase(self, devices: DataFrame, last_batch: int) -> list[str]:
        """Delete `devices` by `scode` from all batches up to `last_batch`, and return the `superseded` paths.

        Only days that contain one of the devices are rewritten. This is a no-op for tables without device ids.
        """
        if "scode" not in self._columns:
            return []
        matched_df = (
            self.history()
            .filter(col("batch") <= last_batch)
            .join(devices, "scode", "left_semi")
        )
        for day_dir in self._day_folders(
            [row.day for row in matched_df.select("day").distinct().collect()]
        ).values():
            self._merge(
                day_dir, last_batch, lambda df: df.join(devices, "scode", "left_anti")
            )
        return self.superseded()

    def superseded(self) -> list[str]:
        """Return the paths of directories replaced by merges. New reads do not need them."""
        return [
            folder.path
            for day_dir in self._day_folders().values()
            for folder in _list_superseded_dirs(day_dir)
        ]

    def _read_parts(self, batch_dirs: Iterable[Folder]) -> DataFrame:
        spark = self._folder.spark
        paths = [batch_dir.path for batch_dir in batch_dirs]
        reader = spark.read.schema(self._stored_schema).option(
            "basePath", self._folder.path
        )
        df = (
            reader.parquet(*paths)
            if paths
            else create_local_df(spark, [], self._stored_schema)
        )
        return df.select(*self._columns, "batch")

    def _merge(self, day_dir: Folder, last_batch: int, row_filter: RowFilter) -> None:
        """Merge a day's batches up to `last_batch` into a new generation, visible to readers only once complete."""
        generation_dir = _get_generation_dir(
            day_dir, max(_list_numbered_dirs(day_dir, GENERATION_PREFIX)) + 1
        )
        generation_dir.write_text(CLAIMED_MARKER, "")
        self._own_generations.add(generation_dir)
        live_dirs = _list_live_dirs(day_dir)
        # A concurrent merge may already include later batches, and its output cannot be split by batch.
        last_batch = max(last_batch, min(live_dirs))
        merged_df = self._current(
            self._read_parts(
                live_dirs[batch_id] for batch_id in live_dirs if batch_id <= last_batch
            )
        ).drop("day")
        filtered_df = row_filter(merged_df) if "scode" in self._columns else merged_df
        filtered_df.hint("rebalance").write.parquet(
            (generation_dir / f"{BATCH_PREFIX}{last_batch}").path
        )
        generation_dir.mark(MERGED_MARKER)

    def _current(self, history_df: DataFrame) -> DataFrame:
        return history_df.drop("batch")

    def _remove_own(self, day_dir: Folder, candidate_dirs: list[Folder]) -> None:
        """Delete only the candidate directories that this run wrote."""
        owned_dirs = self._own_generations | {
            _get_generation_dir(day_dir, 0) / f"{BATCH_PREFIX}{batch_id}"
            for batch_id in self._own_batches
        }
        for folder in owned_dirs.intersection(candidate_dirs):
            folder.remove()

    def _day_folders(self, days: Collection[str] | None = None) -> dict[str, Folder]:
        names_by_day = {
            unquote(name.removeprefix(DAY_PREFIX)): name
            for name in self._folder.names(DAY_PREFIX)
        }
        return {
            day: self._folder / name
            for day, name in names_by_day.items()
            if days is None or day in days
        }


class UpsertTable(AppendTable):
    """A table with one row per key, into which each batch upserts. The key is every column not in `values`."""

    def __init__(self, folder: Folder, schema: str, values: Sequence[str]):
        super().__init__(folder, schema)
        self._values = values
        self._keys = [name for name in self._columns if name not in values]

    def _current(self, history_df: DataFrame) -> DataFrame:
        latest_values = (max_by(name, "batch").alias(name) for name in self._values)
        return (
            history_df.groupBy(*self._keys).agg(*latest_values).select(*self._columns)
        )


class TotalsTable(UpsertTable):
    """A keyed table whose value columns are summed across batches."""

    def _current(self, history_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._values)
        return history_df.groupBy(*self._keys).agg(*sums).select(*self._columns)


def _list_numbered_dirs(folder: Folder, prefix: str) -> dict[int, Folder]:
    return {
        int(name.removeprefix(prefix)): folder / name for name in folder.names(prefix)
    }


def _get_generation_dir(day_dir: Folder, generation: int) -> Folder:
    return day_dir / f"{GENERATION_PREFIX}{generation}"


def _get_latest_generation(day_dir: Folder) -> int:
    """Return the number of the day's latest fully merged generation, or 0 if there is none."""
    generation_dirs = _list_numbered_dirs(day_dir, GENERATION_PREFIX)
    return next(
        (
            generation
            for generation in sorted(generation_dirs, reverse=True)
            if generation_dirs[generation].is_marked(MERGED_MARKER)
        ),
        0,
    )


def _list_live_dirs(day_dir: Folder) -> dict[int, Folder]:
    """Return the directories to read, keyed by batch id: the latest merge output and all later batches."""
    latest_generation = _get_latest_generation(day_dir)
    merged_dirs = (
        _list_numbered_dirs(
            _get_generation_dir(day_dir, latest_generation), BATCH_PREFIX
        )
        if latest_generation
        else {}
    )
    batch_dirs = _list_numbered_dirs(_get_generation_dir(day_dir, 0), BATCH_PREFIX)
    return merged_dirs | {
        batch_id: folder
        for batch_id, folder in batch_dirs.items()
        if batch_id > max(merged_dirs, default=-1)
    }


def _list_superseded_dirs(day_dir: Folder) -> list[Folder]:
    """Return the batch directories covered by the latest merge, and earlier merge generations, complete or not."""
    latest_generation = _get_latest_generation(day_dir)
    if not latest_generation:
        return []
    last_batch = max(
        _list_numbered_dirs(
            _get_generation_dir(day_dir, latest_generation), BATCH_PREFIX
        )
    )
    batch_dirs = [
        folder
        for batch_id, folder in _list_numbered_dirs(
            _get_generation_dir(day_dir, 0), BATCH_PREFIX
        ).items()
        if batch_id <= last_batch
    ]
    return batch_dirs + [
        folder
        for generation, folder in _list_numbered_dirs(
            day_dir, GENERATION_PREFIX
        ).items()
        if 0 < generation < latest_generation
    ]
