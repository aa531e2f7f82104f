"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from audiloom.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[Folder]] = ContextVar("scratch folders")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, inside the folder that `spark.checkpoint.dir` names."""
    scratch_dir = Folder(spark, _shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch directories created inside the block.

    Use this for work that ends in a write. A DataFrame returned to a caller may still depend on its scratch tables.
    """
    scratch_dirs: list[Folder] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch table and read it back.

    This truncates the lineage, pins values that a retry could change, and gives the planner the actual size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="audiloom-"))
    return sc.getCheckpointDir()
