"""Read and write the manually maintained brand CSV: UTF-8, with a header and a leading unnamed index column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from audiloom.sources.schemas import ENTRY_COLUMNS

HEADER = ("", *ENTRY_COLUMNS)
BRAND_FILE_SCHEMA = StructType([StructField(name, StringType()) for name in HEADER])

# Spreadsheet CSV dialect: quotes are doubled, backslashes are literal, and fields keep whitespace and may span lines.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_brand_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a brand CSV file, or a directory of them, as the `brands` input.

    Fields are read as strings to preserve values such as '007' and '1e3'. A header that does not match the
    schema fails the read, so reordered columns are not silently mapped to the wrong fields.
    """
    raw_brands = (
        spark.read.options(**CSV_OPTIONS, enforceSchema=False)
        .schema(BRAND_FILE_SCHEMA)
        .csv(path)
    )
    return raw_brands.toDF("row_no", *ENTRY_COLUMNS).withColumn(
        "row_no", col("row_no").try_cast("bigint")
    )


def write_brand_file(brands: DataFrame, output_dir: str) -> None:
    """Write `brands` to a new directory in the brand CSV format, for manual editing."""
    brands.select("row_no", *ENTRY_COLUMNS).toDF(*HEADER).write.options(
        **CSV_OPTIONS
    ).csv(output_dir)
