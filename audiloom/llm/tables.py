"""Schemas and reader for the text corpus tables."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet`, including any columns beyond the standard schema."""
    if name not in CORPUS_SCHEMAS:
        raise KeyError(f"there is no corpus table {name!r}")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
