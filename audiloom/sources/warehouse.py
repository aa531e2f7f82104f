"""Published tables, stored as immutable directories under one location, with metadata tracking which are visible."""

import hashlib
import uuid
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from audiloom.functions.days import parse_day
from audiloom.session import get_shuffle_partitions
from audiloom.sources.catalog import Catalog, parse_partition_values, quote_sql_string
from audiloom.sources.commits import (
    COMMITS_DIR,
    EMPTY_RELEASE,
    Commit,
    RejectedWrite,
    Release,
    superseded_commits,
)
from audiloom.sources.folders import Folder
from audiloom.sources.schemas import Table

WRITE_ID_COLUMN = "write_id"
STARTED_DAYS_DIR = "_begun_days"
PUBLISHED_MARKER = "_PUBLISHED"
BUCKETS_PREFIX = "_buckets-"
VERSION_PREFIX = "version-"
# Spark's directory name for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UnpublishedDayError(RuntimeError):
    """Raised when a required day was never written, was only partially written, or has expired."""


class StagedWrite(NamedTuple):
    """A full day partition that has been written but is not visible to readers."""

    table: Table
    day: str
    write: str


class Warehouse:
    """Creates, overwrites and reads the tables under `location`.

    Each write to a day-partitioned table goes to a new, immutable directory, `<table>/write_id=<id>/day=<day>`.
    A commit file then lists the active writes, and the table's view is switched to them atomically. If a writer
    fails, readers, including plain SQL, see either the complete old partition or the complete new one. A table
    without day partitions is overwritten in full with a new `version-<n>` directory.

    Publishing never deletes data; `superseded` lists what retention can remove. A warehouse can be opened from its
    files alone, so a metastore is optional. Each table supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.root = Folder(spark, location).qualified()
        self.database = (
            database
            or f"audiloom_{hashlib.sha256(self.root.path.encode()).hexdigest()[:16]}"
        )
        self._catalog = Catalog(self.root, self.database)
        self._shown: dict[Table, Commit | Folder] = {}
        self._own_folders: set[str] = set()

    def name(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return f"{self.database}.{table.name}"

    def storage_name(self, table: Table) -> str:
        """Return the name of a day-partitioned view's backing table, which includes old releases and staged writes."""
        return f"{self.name(table)}_writes"

    def exists(self, table: Table) -> bool:
        return (
            (self._home(table) / COMMITS_DIR).exists()
            if table.has_days
            else self._current_version(table) is not None
        )

    def create(self, table: Table) -> Folder:
        """Create the table if it does not exist, sync the catalog with its files, and return its directory."""
        if not table.has_days:
            return self._open_version(table)
        self._open(table)
        return self._home(table)

    def register_partitions(self, table: Table) -> None:
        """Register any stored partitions that are missing from the catalog. Idempotent."""
        self._register_missing(table, self._open(table))

    def read(self, table: Table) -> DataFrame:
        """Return the current snapshot of the table. Later commits do not affect the returned DataFrame."""
        self.create(table)
        return self.spark.table(self.name(table))

    def read_day(self, table: Table, day: str, missing_ok: bool = False) -> DataFrame:
        """Read a published day. With `missing_ok`, a day that was never started or was rolled back returns no rows."""
        parse_day(day)
        commit = self._open(table)
        if not commit.in_force(day).complete:
            started = commit.releases.get(
                day, (self._home(table) / STARTED_DAYS_DIR).is_marked(day)
            )
            if started or not missing_ok:
                raise UnpublishedDayError(
                    f"day {day} of {table.name} is not published; run the step that writes it"
                )
        return self.spark.table(self.name(table)).filter(col("day") == day)

    def published_days(self, table: Table) -> list[str]:
        """Return the sorted days that `read_day` accepts."""
        commit = self._open(table)
        return sorted(day for day in commit.releases if commit.in_force(day).complete)

    def replace_day(self, table: Table, day: str, df: DataFrame) -> None:
        """Overwrite one day partition with `df`, clearing any audiences and ID types that are absent from `df`.

        `df` may be derived from the same partition. If the write fails, the partition is unchanged.
        """
        parse_day(day)
        (self._home(table) / STARTED_DAYS_DIR).mark(day)
        self.release(self.offer_day(table, day, df))

    def replace_days(self, table: Table, df: DataFrame) -> None:
        """Atomically overwrite only the day partitions present in `df`."""
        write_id, days = self._write(
            table, _writer(table, df.hint("rebalance", *table.partitions))
        )
        self._release(table, write_id, days)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` without modifying existing rows."""
        (write_id, days), commit = self._write(table, _writer(table, df)), self._open(
            table
        )
        updated = {
            day: commit.in_force(day)._replace(
                writes=[*commit.in_force(day).writes, write_id]
            )
            for day in days
        }
        self._commit(
            table,
            {
                day: [*commit.releases.get(day, [])[:-1], release]
                for day, release in updated.items()
            },
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which may be derived from it. On failure, the table is unchanged."""
        if table.has_days:
            write_id, days = self._write(table, _writer(table, df))
            self._commit(
                table,
                self._no_days(table) | dict.fromkeys(days, [Release([write_id], True)]),
                held={},
            )
            return
        version_dir = self._next_version(table)
        if table.bucket_key:
            # Spark only writes buckets through the catalog, so save the new version as a temporary staging table.
            num_buckets = get_shuffle_partitions(self.spark)
            staging_table = f"{self.name(table)}_{uuid.uuid4().hex}"
            _writer(table, df).bucketBy(num_buckets, table.bucket_key).saveAsTable(
                staging_table, path=version_dir.path
            )
            self.spark.sql(f"DROP TABLE {staging_table}")
            version_dir.mark(f"{BUCKETS_PREFIX}{num_buckets}")
        else:
            _writer(table, df).save(version_dir.path)
        self._own_folders.add(version_dir.path)
        version_dir.mark(PUBLISHED_MARKER)
        self._open_version(table)

    def reset(self, table: Table) -> None:
        """Reset the table to its initial, empty state."""
        if table.has_days:
            self._commit(table, self._no_days(table), held={})
        else:
            self._next_version(table).mark(PUBLISHED_MARKER)
            self._open_version(table)

    def offer_day(self, table: Table, day: str, df: DataFrame) -> StagedWrite:
        """Stage `df` as one day partition. Readers do not see it until it is published with `release`."""
        parse_day(day)
        output_df = _cast_to_schema(table, df.withColumn("day", lit(day))).drop("day")
        if table.range_keys:
            # Range partitioning writes each small partition to one file and spreads large ones across many tasks.
            output_df = output_df.repartitionByRange(
                get_shuffle_partitions(self.spark), *table.range_keys
            )
        writer = output_df.write.format(table.file_format).partitionBy(
            *table.partitions[1:]
        )
        write_id, _ = self._write(table, writer, f"day={day}")
        return StagedWrite(table, day, write_id)

    def read_offer(self, staged: StagedWrite) -> DataFrame:
        """Read the stored rows of a staged write."""
        storage_df = self.spark.table(self.storage_name(staged.table))
        return storage_df.filter(col(WRITE_ID_COLUMN) == staged.write).select(
            *staged.table.columns
        )

    def release(self, staged: StagedWrite) -> None:
        """Publish a new or previously rejected staged write, replacing its entire day partition."""
        self._release(staged.table, staged.write, [staged.day])

    def hold(self, staged: StagedWrite, reason: str) -> None:
        """Record a staged write as rejected for `reason`, and retain it for inspection."""
        self._commit(
            staged.table,
            {},
            self._open(staged.table).held
            | {staged.write: RejectedWrite(staged.day, reason)},
        )

    def held_offers(self, table: Table) -> dict[StagedWrite, str]:
        """Return the rejected writes and their rejection reasons, oldest first."""
        return {
            StagedWrite(table, rejected.day, write_id): rejected.reason
            for write_id, rejected in self._open(table).held.items()
        }

    def undo_release(self, table: Table, day: str) -> bool:
        """Roll back a day's latest release, which may leave it empty. Return False if there is none to roll back."""
        commit = self._open(table)
        if not commit.in_force(day).complete:
            return False
        previous_releases = commit.releases[day][:-1]
        required_partitions = {
            (write_id, day)
            for release in previous_releases[-1:]
            for write_id in release.writes
        }
        if not required_partitions <= self._day_folders(table).keys():
            raise UnpublishedDayError(
                f"the previous release of day {day} of {table.name} has been deleted"
            )
        self._commit(table, {day: previous_releases})
        return True

    def forget_history(self, table: Table) -> None:
        """Discard all previous releases and rejected writes, so that their rows can never become visible."""
        current_releases = {
            day: history[-1:] for day, history in self._open(table).releases.items()
        }
        self._unregister_forgotten(
            table, self._commit(table, current_releases, held={})
        )

    def expire_days(self, table: Table, days: Collection[str]) -> None:
        """Drop days from the table and the catalog without deleting their files, which `superseded` then lists.

        This is idempotent. An expired day becomes readable again if it is rewritten.
        """
        expired = dict.fromkeys(
            self._open(table).releases.keys() & set(days), [EMPTY_RELEASE]
        )
        self._unregister_forgotten(table, self._commit(table, expired))

    def superseded(self, table: Table) -> list[str]:
        """List replaced, expired and orphaned day or version directories. Only a rollback may still need them."""
        if not table.has_days:
            table_dir = self._home(table)
            current = self._open_version(table)
            return [
                path
                for name in table_dir.names(VERSION_PREFIX)
                if (path := (table_dir / name).path) < current.path
            ]
        commit = self._open(table)
        day_dirs = self._day_folders(table)
        superseded_keys = sorted(
            day_dirs.keys() - commit.visible() - commit.offered(),
            key=lambda key: key[::-1],
        )
        return [day_dirs[key].path for key in superseded_keys]

    def superseded_commits(self, table: Table) -> list[str]:
        """List the commit files no longer needed for reads or rollbacks, in deletion order."""
        return superseded_commits(self._home(table))

    def remove_own_superseded(self, table: Table) -> None:
        """Delete only the `superseded` directories written by this instance."""
        for path in self._own_folders.intersection(self.superseded(table)):
            Folder(self.spark, path).remove()

    def _home(self, table: Table) -> Folder:
        return self.root / table.name

    def _open(self, table: Table) -> Commit:
        """Return the latest commit, syncing the catalog if it came from another writer or one that crashed."""
        table_dir = self._home(table)
        storage_table = self.storage_name(table)
        while (
            commit := self._shown.get(table, Commit()).newest(table_dir)
        ) != self._shown.get(table):
            if not commit.number and table_dir.names(VERSION_PREFIX):
                raise ValueError(
                    f"{table_dir.path} has an older layout; load its days into a new warehouse"
                )
            is_new = self._catalog.declare(
                storage_table, table, table_dir, leading=[WRITE_ID_COLUMN]
            )
            if is_new and commit.remembered():
                self.spark.catalog.recoverPartitions(storage_table)
                self._unregister_forgotten(table, commit)
            elif commit.remembered():
                self._register_missing(table, commit)
            self._show(table, commit)
        return commit

    def _show(self, table: Table, commit: Commit) -> None:
        visible_keys = ", ".join(
            sorted(
                quote_sql_string(f"{day}/{write_id}")
                for write_id, day in commit.visible()
            )
        )
        predicate = f"concat(coalesce(day, '{NULL_PARTITION}'), '/', {WRITE_ID_COLUMN}) IN ({visible_keys or 'NULL'})"
        query = f"SELECT {', '.join(table.columns)} FROM {self.storage_name(table)} WHERE {predicate}"
        self._catalog.point(self.name(table), query)
        self._shown[table] = commit

    def _commit(
        self,
        table: Table,
        updates: Mapping[str, list[Release]],
        held: dict | None = None,
    ) -> Commit:
        """Atomically replace the release history of each day in `updates`."""
        parent = self._open(table)
        commit = parent.followed_by(
            self._home(table),
            releases=parent.releases | updates,
            held=parent.held if held is None else held,
        )
        self._show(table, commit)
        return commit

    def _release(self, table: Table, write_id: str, days: Collection[str]) -> None:
        commit = self._open(table)
        releases = {
            day: [*commit.releases.get(day, []), Release([write_id], True)]
            for day in days
        }
        self._commit(
            table,
            releases,
            {key: rejected for key, rejected in commit.held.items() if key != write_id},
        )

    def _no_days(self, table: Table) -> dict[str, list[Release]]:
        return dict.fromkeys(
            [
                *self._open(table).releases,
                *(self._home(table) / STARTED_DAYS_DIR).names(""),
            ],
            [],
        )

    def _write(
        self, table: Table, writer: DataFrameWriter, subdir: str = ""
    ) -> tuple[str, list[str]]:
        """Write to a new directory and register its partitions without publishing. Return the write ID and days."""
        self._open(table)
        table_dir = self._home(table)
        write_id = uuid.uuid4().hex
        paths = [f"{WRITE_ID_COLUMN}={write_id}"]
        try:
            writer.save((table_dir / paths[0] / subdir).path)
        except BaseException:
            (table_dir / paths[0]).remove()
            raise
        day_paths = _list_partition_dirs(table_dir, paths, "day")
        self._own_folders.update((table_dir / path).path for path in day_paths)
        self._register(table, day_paths)
        return write_id, [parse_partition_values(path)["day"] for path in day_paths]

    def _register(self, table: Table, day_paths: list[str]) -> None:
        paths = day_paths
        for column in table.partitions[1:]:
            paths = _list_partition_dirs(self._home(table), paths, column)
        self._catalog.add_partitions(self.storage_name(table), paths)

    def _register_missing(self, table: Table, commit: Commit) -> None:
        """Register partitions committed by writers that use a different catalog."""
        missing = commit.remembered() - set(
            map(
                _parse_write_id_and_day,
                self._catalog.partitions(self.storage_name(table)),
            )
        )
        day_paths = _list_partition_dirs(
            self._home(table),
            {f"{WRITE_ID_COLUMN}={write_id}" for write_id, _ in missing},
            "day",
        )
        self._register(
            table,
            [path for path in day_paths if _parse_write_id_and_day(path) in missing],
        )

    def _day_folders(self, table: Table) -> dict[tuple[str, str], Folder]:
        """Map (write ID, day) to its directory. Temporary task output left by a killed write has an empty day."""
        table_dir = self._home(table)
        write_paths = table_dir.names(f"{WRITE_ID_COLUMN}=")
        temp_paths = [
            f"{path}/_temporary"
            for path in write_paths
            if (table_dir / path).is_marked("_temporary")
        ]
        return {
            _parse_write_id_and_day(path): table_dir / path
            for path in _list_partition_dirs(table_dir, write_paths, "day") + temp_paths
        }

    def _unregister_forgotten(self, table: Table, commit: Commit) -> None:
        storage_table = self.storage_name(table)
        referenced = commit.remembered()
        unreferenced = [
            path
            for path in self._catalog.partitions(storage_table)
            if _parse_write_id_and_day(path) not in referenced
        ]
        self._catalog.drop_partitions(storage_table, unreferenced)

    def _open_version(self, table: Table) -> Folder:
        version_dir = self._current_version(table)
        if version_dir is None:
            version_dir = self._next_version(table)
            version_dir.mark(PUBLISHED_MARKER)
        if self._shown.get(table) != version_dir:
            storage_table = (
                f"{self.name(table)}_v{version_dir.path.rpartition(VERSION_PREFIX)[2]}"
            )
            num_buckets = "".join(version_dir.names(BUCKETS_PREFIX)).removeprefix(
                BUCKETS_PREFIX
            )
            if (
                self._catalog.declare(
                    storage_table, table, version_dir, buckets=num_buckets
                )
                and table.partitions
            ):
                self.spark.catalog.recoverPartitions(storage_table)
            self._catalog.point(
                self.name(table),
                f"SELECT {', '.join(table.columns)} FROM {storage_table}",
            )
            self._shown[table] = version_dir
        return version_dir

    def _current_version(self, table: Table) -> Folder | None:
        table_dir = self._home(table)
        versions_desc = (
            table_dir / name for name in reversed(table_dir.names(VERSION_PREFIX))
        )
        return next(
            (
                version
                for version in versions_desc
                if version.is_marked(PUBLISHED_MARKER)
            ),
            None,
        )

    def _next_version(self, table: Table) -> Folder:
        table_dir = self._home(table)
        version_numbers = [
            int(name.removeprefix(VERSION_PREFIX))
            for name in table_dir.names(VERSION_PREFIX)
        ]
        return table_dir / f"{VERSION_PREFIX}{max(version_numbers, default=0) + 1:06d}"


def _list_partition_dirs(
    table_dir: Folder, paths: Collection[str], column: str
) -> list[str]:
    return [
        f"{path}/{name}"
        for path in paths
        for name in (table_dir / path).names(f"{column}=")
    ]


def _parse_write_id_and_day(path: str) -> tuple[str, str]:
    values = parse_partition_values(path)
    return values[WRITE_ID_COLUMN], values.get("day", "")


def _cast_to_schema(table: Table, df: DataFrame) -> DataFrame:
    return df.select(
        *(
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(table.schema)
        )
    )


def _writer(table: Table, df: DataFrame) -> DataFrameWriter:
    return (
        _cast_to_schema(table, df)
        .write.format(table.file_format)
        .partitionBy(*table.partitions)
    )
