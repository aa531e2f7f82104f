"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory on HDFS, an object store or a local disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> "Folder":
        """Return this directory with a fully qualified path, including the file system scheme."""
        return Folder(
            self.spark,
            self._file_system().makeQualified(self._hadoop_path()).toString(),
        )

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with `prefix`, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system().listStatus(self._hadoop_path())
        )
        return sorted(name for name in names if name.startswith(prefix))

    def mark(self, marker: str) -> None:
        """Write an empty marker file, creating the directory if needed."""
        self._file_system().create((self / marker)._hadoop_path(), True).close()

    def is_marked(self, marker: str) -> bool:
        return (self / marker).exists()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the directory. Fails if the file already exists."""
        with closing(
            self._file_system().create((self / name)._hadoop_path(), False)
        ) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self, name: str) -> str:
        with closing(self._file_system().open((self / name)._hadoop_path())) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: "Folder") -> None:
        """Rename this directory or file to `target`, which must not already exist."""
        file_system = self._file_system()
        file_system.mkdirs(target._hadoop_path().getParent())
        if target.exists() or not file_system.rename(
            self._hadoop_path(), target._hadoop_path()
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        self._file_system().delete(self._hadoop_path(), True)

    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())
