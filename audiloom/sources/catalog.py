"""SQL catalog for a warehouse. Tables are exposed as views because a view can be redefined atomically."""

import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from audiloom.sources.folders import Folder
from audiloom.sources.schemas import Table


class Catalog:
    """A database whose external tables are all stored under `root`."""

    def __init__(self, root: Folder, database: str):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a database name")
        self._spark, self._root = root.spark, root
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quote_sql_string(root.path)}"
        )

    def declare(
        self,
        name: str,
        table: Table,
        folder: Folder,
        leading: Sequence[str] = (),
        buckets: str = "",
    ) -> bool:
        """Register `folder` as an external table, partitioned first by the `leading` columns.

        Return False if the table is already registered at that location.
        """
        if self._spark.catalog.tableExists(name):
            metadata_rows = self._spark.sql(f"DESCRIBE EXTENDED {name}").collect()
            location = unquote(
                next(
                    row.data_type for row in metadata_rows if row.col_name == "Location"
                )
            )
            if location != unquote(folder.path):
                raise ValueError(f"{name} belongs to another warehouse, at {location}")
            return False
        partition_columns = [*leading, *table.partitions]
        schema_ddl = "".join(f"{column} string, " for column in leading) + table.schema
        layout_ddl = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        layout_ddl += (
            f" CLUSTERED BY ({table.bucket_key}) INTO {buckets} BUCKETS"
            if buckets
            else ""
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING {table.file_format} "
            f"{layout_ddl} LOCATION {quote_sql_string(folder.path)}"
        )
        return True

    def point(self, view: str, query: str) -> None:
        """Define `view` as `query`. An existing view is altered because replacing it would briefly drop it."""
        if not self._spark.catalog.tableExists(view):
            self._spark.sql(
                f"CREATE VIEW {view} COMMENT {quote_sql_string(self._root.path)} AS {query}"
            )
        elif (
            owner_path := self._spark.catalog.getTable(view).description
        ) == self._root.path:
            self._spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            raise ValueError(f"{view} belongs to another warehouse, at {owner_path}")

    def add_partitions(self, name: str, paths: Collection[str]) -> None:
        if paths:
            self._spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(_format_partition_spec, paths))}"
            )

    def partitions(self, name: str) -> list[str]:
        return [row[0] for row in self._spark.sql(f"SHOW PARTITIONS {name}").collect()]

    def drop_partitions(self, name: str, paths: Collection[str]) -> None:
        """Drop partitions from the catalog. The table is external, so the data files are not deleted."""
        if paths:
            self._spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(_format_partition_spec, paths))}"
            )


def parse_partition_values(path: str) -> dict[str, str]:
    """Parse a relative partition path such as `day=20230801/scode_type=adid` into a column-to-value mapping."""
    path_parts = (part.partition("=") for part in path.split("/"))
    return {column: unquote(value) for column, _, value in path_parts}


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_partition_spec(path: str) -> str:
    return f"PARTITION ({', '.join(f'{name} = {quote_sql_string(value)}' for name, value in parse_partition_values(path).items())})"
