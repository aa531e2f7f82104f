"""Replay a stored table through a streaming job, to backfill its tables or to test it."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, monotonically_increasing_id

from audiloom.sources.folders import Folder
from audiloom.sources.scratch import new_scratch_path, scratch_scope
from audiloom.streaming.job import StreamJob, read_input_stream


def replay(job: StreamJob, df: DataFrame, deliveries: int = 3) -> DataFrame:
    """Stream every row of `df` through `job`, and return the job's result.

    Each partition is split into `deliveries` consecutive batches, preserving arrival order. To simulate a restart,
    the job stops before the last batch and then resumes from its checkpoint.
    """
    with scratch_scope():
        work_dir = Folder(job.spark, new_scratch_path(job.spark, "replay"))
        batch_dirs = _write_micro_batches(df, deliveries, work_dir / "staged")
        input_dir = work_dir / "inbox"
        files_per_batch = max(
            math.ceil(
                sum(len(batch_dir.names("part-")) for batch_dir in batch_dirs)
                / deliveries
            ),
            1,
        )
        indexed_batches = list(enumerate(batch_dirs))
        for run_batches in (indexed_batches[:-1], indexed_batches[-1:]):
            for index, batch_dir in run_batches:
                batch_dir.move_to(input_dir / str(index))
            job.start(
                read_input_stream(
                    job.spark, job.source, (input_dir / "*").path, files_per_batch
                )
            ).awaitTermination()
    job.release()
    return job.result()


def _write_micro_batches(
    df: DataFrame, deliveries: int, output_dir: Folder
) -> list[Folder]:
    """Write `df` as one directory per micro-batch, and return the directories in order."""
    # The lower 33 bits of this ID are the row index within the partition.
    row_index = monotonically_increasing_id() % 2**33
    max_partition_rows = (
        df.select(row_index.alias("place")).agg(F.max("place")).first()[0] or 0
    ) + 1
    batch_index = least(
        floor(row_index * deliveries / max_partition_rows), lit(deliveries - 1)
    )
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        output_dir.path
    )
    return [
        batch_dir
        for index in range(deliveries)
        if (batch_dir := output_dir / f"delivery={index}").exists()
    ]
