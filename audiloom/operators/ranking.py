"""Global ranking without the single-task bottleneck of an unpartitioned window."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id

from audiloom.sources.literals import create_local_df
from audiloom.sources.scratch import materialize


def with_rows_before(
    df: DataFrame, *order_by: Column, weight: Column | None = None
) -> DataFrame:
    """Add `rows_before`: the count, or total `weight`, of the preceding rows when sorted by `order_by`.

    The ordering must have no ties; group tied rows and pass their count as the weight. Running totals are computed
    within range partitions, and only one total per partition is collected and broadcast to offset later partitions.
    """
    weight = lit(1) if weight is None else weight
    # Range boundaries are sampled, so materialize to keep partition assignments stable across actions.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id()),
        "ranges",
    )
    partition_totals = dict(
        sorted(partitioned.groupBy("range").agg(F.sum(weight)).collect())
    )
    offset_rows = zip(
        partition_totals, accumulate(partition_totals.values(), initial=0)
    )
    offsets = broadcast(
        create_local_df(df.sparkSession, offset_rows, "range int, range_start bigint")
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows_before = col("range_start") + F.sum(weight).over(window) - weight
    return partitioned.join(offsets, "range").select(
        *df.columns, rows_before.alias("rows_before")
    )
