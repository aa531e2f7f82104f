"""Shared column expressions for text operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from audiloom.llm.arrays import split_by_size, release_freed_memory

BLOCK_BYTES = 2 * 1024 * 1024


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def language_hash(docs: DataFrame) -> Column:
    """Return a hash of `lang`, or the hash of null if the column is missing."""
    return xxhash64("lang" if "lang" in docs.columns else lit(None))


def blockwise_udf(
    func: Callable, return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on blocks of rows containing about `block_bytes` of text.

    The first column must hold the texts. `func` takes Arrow arrays and returns one `return_type` value per row.
    Its memory use therefore depends on the block size and the longest text, not on the partition size.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow(values) -> pa.Array:
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )

    def process_blocks(*columns: pa.Array) -> pa.Array:
        sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy()
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in split_by_size(sizes, block_bytes)
        ]
        release_freed_memory()
        return pa.concat_arrays([to_arrow(values) for values in results or [[]]])

    # The UDF is deterministic. The flag only stops the optimizer from re-evaluating it inside a filter.
    return arrow_udf(process_blocks, spark_type).asNondeterministic()


def map_blocks(
    df: DataFrame,
    values: Column,
    func: Callable,
    output_schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `func` to blocks of texts or lists. Its outputs follow or replace the `keep` columns (default: all).

    Unlike `blockwise_udf`, this yields each block's result immediately, which suits outputs far larger than the input.
    """
    result_schema = StructType.fromDDL(output_schema)
    arrow_fields = to_arrow_type(result_schema)
    passthrough_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in result_schema.names
    ]
    input_df = df.select(values, *map(named, passthrough_cols)).toDF(
        *(f"_{i}" for i in range(len(passthrough_cols) + 1))
    )
    schema = StructType(input_df.schema.fields[1:] + result_schema.fields)

    def process_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_list(batch[0].type)
                else pc.binary_length
            )
            for row_slice in split_by_size(
                length_func(batch[0]).fill_null(0).to_numpy(), BLOCK_BYTES
            ):
                block, *passthrough = batch[row_slice].columns
                results = [
                    array.cast(field.type)
                    for array, field in zip(func(block), arrow_fields, strict=True)
                ]
                yield pa.record_batch(passthrough + results, schema.names)

    return input_df.mapInArrow(process_blocks, schema).toDF(
        *passthrough_cols, *result_schema.names
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it inside a lambda."""
    return transform(F.array(value), body)[0]
