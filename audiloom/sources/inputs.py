"""Access to the input tables of a run."""

from pyspark.sql import DataFrame, SparkSession

from audiloom.sources.schemas import INPUT_SCHEMAS


class Inputs:
    """Input tables by name, read with their declared schemas from `<folder>/<name>.parquet`.

    Each can be a single file or a directory partitioned by day. To use another source, such as a catalog,
    a database or a CSV file, pass a DataFrame under the table's name to override the file.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self._folder = folder
        self._tables = tables

    @property
    def names(self) -> list[str]:
        return sorted({*self._tables, *(INPUT_SCHEMAS if self._folder else ())})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.names:
            raise KeyError(f"there is no input table {name!r}")
        if name not in self._tables:
            self._tables[name] = self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                f"{self._folder}/{name}.parquet"
            )
        return self._tables[name]

    def replacing(self, **tables: DataFrame) -> "Inputs":
        """Return a copy with the given tables overridden or added."""
        return Inputs(self.spark, self._folder, **{**self._tables, **tables})
