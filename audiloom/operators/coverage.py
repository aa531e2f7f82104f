"""Coverage metrics showing each signal source's contribution to the daily profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    size,
    when,
)

from audiloom.functions.identity import device_id_type

COUNT_COLUMNS = {
    "activity": "activity_codes",
    "persona": "persona_codes",
    "locations": "location_codes",
    "predictions": "prediction_codes",
    "carriers": "carrier_codes",
}


def source_segment_counts(signals: DataFrame) -> DataFrame:
    """Count each device's distinct exposed codes, per source and across all sources."""
    agg_exprs = (
        collect_set(when(col("source") == name, col("segment"))).alias(name)
        for name in COUNT_COLUMNS
    )
    code_arrays = {column: col(name) for name, column in COUNT_COLUMNS.items()}
    code_arrays["total_codes"] = array_distinct(concat(*COUNT_COLUMNS))
    counts = (
        size(codes).cast("bigint").alias(column)
        for column, codes in code_arrays.items()
    )
    return signals.groupBy("scode").agg(*agg_exprs).select("scode", *counts)


def source_coverage(signals: DataFrame) -> DataFrame:
    """Return the device count and mean code count, grouped by ID type and combination of contributing sources."""
    sources = concat_ws(
        ",",
        *(when(col(column) > 0, name) for name, column in sorted(COUNT_COLUMNS.items()))
    )
    return (
        source_segment_counts(signals)
        .groupBy(
            sources.alias("sources"), device_id_type(col("scode")).alias("scode_type")
        )
        .agg(count("*").alias("devices"), avg("total_codes").alias("mean_codes"))
    )
