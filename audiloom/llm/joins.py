"""Skew-resistant joins that enrich large tables without sending all rows of a hot key to one task."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from audiloom.llm.columns import unique_column_name
from audiloom.operators.frames import (
    broadcast_if_small,
    fits_broadcast,
    repartition_by_keys,
)
from audiloom.session import get_shuffle_partitions
from audiloom.sources.scratch import materialize, new_scratch_path

PROBES_PER_SLICE = 1000


def document_key() -> Column:
    """Return the document join key: the id, plus a checksum of the text in case ids are null or duplicated."""
    return struct(col("doc_id").alias("doc_id"), F.hash("text").alias("checksum"))


def with_facts(docs: DataFrame, facts: DataFrame) -> tuple[DataFrame, str]:
    """Left join `facts` onto `docs` and return the result with the name of the added column (null if unmatched).

    `facts` must have at most one (document, fact) row per `document_key`. It should include only the documents that
    need processing: as long as it is small enough to broadcast, the texts are not shuffled.
    """
    key_col = unique_column_name(docs, "document")
    fact_col = unique_column_name(docs, "fact")
    materialized = broadcast_if_small(
        materialize(facts.toDF(key_col, fact_col), "document-facts")
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(materialized, key_col, "left")
        .drop(key_col),
        fact_col,
    )


class AnnotatedTexts:
    """Documents that can be joined with facts repeatedly while being shuffled at most once.

    The first time the facts are too large to broadcast, the documents are written to a bucketed table that later
    joins reuse.
    """

    def __init__(self, docs: DataFrame):
        self._key = unique_column_name(docs, "document")
        self._fact = unique_column_name(docs, "fact")
        self._docs = docs.withColumn(self._key, document_key())
        self._in_buckets = False

    def with_facts(self, facts: DataFrame) -> tuple[DataFrame, str]:
        """Left join `facts` onto the documents. See the module-level `with_facts`."""
        materialized = materialize(facts.toDF(self._key, self._fact), "document-facts")
        can_broadcast = fits_broadcast(materialized)
        if not can_broadcast and not self._in_buckets:
            self._docs, self._in_buckets = (
                _materialize_bucketed(self._docs, self._key),
                True,
            )
        # A hash join avoids sorting the texts, so they do not spill to disk.
        build_side = materialized.hint("broadcast" if can_broadcast else "shuffle_hash")
        return (
            self._docs.join(build_side, self._key, "left").drop(self._key),
            self._fact,
        )


def _materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize `df` as a scratch table bucketed by `key`. The catalog entry is only needed to open the table."""
    spark = df.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    writer = (
        repartition_by_keys(df, key)
        .write.format("parquet")
        .bucketBy(get_shuffle_partitions(spark), key)
    )
    writer.saveAsTable(
        name, path=new_scratch_path(spark, "bucketed-documents"), compression="zstd"
    )
    bucketed = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed


def materialize_with_salt(df: DataFrame, key: str, rows_per_salt: int) -> DataFrame:
    """Materialize `df` and add a hot key flag (`crowded`) and a salt (`slice`).

    About `rows_per_salt` rows of a key share each salt, or fewer if the average shuffle partition is smaller.
    Salts are derived from row positions in the materialized table, so they spread even duplicate rows and are stable
    across retries. No rows are dropped. Only the number of salts per key is estimated, from a sample of about
    `PROBES_PER_SLICE` rows per salt.
    """
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    materialized = materialize(df, "sliced-rows").withColumn("lot", position_hash)
    rows_per_partition = materialized.count() // get_shuffle_partitions(df.sparkSession)
    rows_per_salt = min(rows_per_salt, max(rows_per_partition, PROBES_PER_SLICE))
    sample_stride = max(rows_per_salt // PROBES_PER_SLICE, 1)
    num_salts = ceil(count("*") * sample_stride / rows_per_salt).alias("slice")
    salt_counts = (
        materialized.filter(col("lot") % sample_stride == 0).groupBy(key).agg(num_salts)
    )
    hot_keys = broadcast_if_small(
        materialize(salt_counts.filter(col("slice") > 1), "crowded-keys")
    )
    salt_columns = {
        "crowded": col("slice").isNotNull(),
        "slice": pmod("lot", coalesce("slice", lit(1))),
    }
    return (
        materialized.join(hot_keys, key, "left").withColumns(salt_columns).drop("lot")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str,
) -> DataFrame:
    """Inner or left join `df` to a lookup table of any size that has one row per key.

    Rows are salted with a hash of `salt_by` to distribute each key across tasks. Each lookup row is replicated only
    for the salts that occur with its key, so rare keys add no overhead.
    """
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(
        salt_col, pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df.sparkSession)))
    )
    salts_by_key = salted.groupBy(*keys).agg(collect_set(salt_col).alias(salt_col))
    replicated_lookup = lookup_df.join(salts_by_key, list(keys)).withColumn(
        salt_col, explode(salt_col)
    )
    return salted.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str,
) -> DataFrame:
    """Join to a lookup table that is often small: broadcast it if it fits, otherwise fall back to `salted_join`."""
    lookup_df = materialize(lookup_df, "lookup")
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_by, how)
