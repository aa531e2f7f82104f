"""Code co-occurrence counts, computed as X^T X for the sparse device-by-code matrix X."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    col,
    count,
    floor,
    size,
    sort_array,
)

from audiloom.functions.codes import string_array
from audiloom.operators.frames import broadcast_if_small, repartition_by_keys
from audiloom.operators.profiles import held_codes
from audiloom.sources.scratch import materialize

# Number of code entries a task processes per block. Limits task memory to a few hundred megabytes.
BLOCK_ENTRIES = 4_000_000
OUTPUT_BATCH_ROWS = 100_000
MAX_DEFERRED_CODES = 32


def pair_counts(profiles: DataFrame, min_shared: int = 1) -> DataFrame:
    """Return (segment_a, segment_b, shared, devices_a, devices_b) for code pairs on at least `min_shared` devices.

    `profiles` must have one row per `scode`, with distinct codes in `segment_list`. Counts are exact and
    `segment_a` is the smaller code.

    To avoid exploding pairs per device, each task multiplies a block of profiles and emits partial counts.
    The `min_shared - 1` longest profiles, including hot keys (IDs reported by many devices), cannot reach the
    threshold on their own. They are excluded from the product, and their counts are added to the resulting pairs.
    """
    by_length = profiles.orderBy(size("segment_list").desc(), "scode").select("scode")
    deferred_ids = string_array(
        row.scode for row in by_length.take(min(min_shared - 1, MAX_DEFERRED_CODES))
    )
    # Assign each deferred profile a unique bit in the bitmask; all other profiles get 0.
    flagged = profiles.withColumn(
        "bit", floor(F.pow(2, array_position(deferred_ids, col("scode")) - 1))
    )
    per_code = (
        held_codes(flagged)
        .groupBy("segment")
        .agg(count("*").alias("devices"), bit_or("bit").alias("bits"))
    )
    code_stats = broadcast_if_small(materialize(per_code, "code-holders"))

    def alias_code_stats(suffix: str) -> DataFrame:
        return code_stats.toDF(*(f"{name}_{suffix}" for name in code_stats.columns))

    partial_counts = _block_products(
        repartition_by_keys(flagged.filter(col("bit") == 0), "scode")
    )
    pairs = partial_counts.groupBy("segment_a", "segment_b").agg(
        F.sum("shared").alias("shared")
    )
    shared_count = col("shared") + bit_count(col("bits_a").bitwiseAND(col("bits_b")))
    return (
        pairs.join(alias_code_stats("a"), "segment_a")
        .join(alias_code_stats("b"), "segment_b")
        .select(
            "segment_a",
            "segment_b",
            shared_count.alias("shared"),
            "devices_a",
            "devices_b",
        )
        .filter(col("shared") >= min_shared)
    )


def either_devices() -> Column:
    """Return the union size for a `pair_counts` row: the number of devices with at least one of the two codes."""
    return col("devices_a") + col("devices_b") - col("shared")


def jaccard() -> Column:
    """Return the Jaccard similarity of the two codes' device sets for a `pair_counts` row."""
    return col("shared") / either_devices()


def pair_lift(profiles: DataFrame, min_shared: int = 5) -> DataFrame:
    """Return `pair_counts` with `lift`, the ratio of observed co-occurrences to those expected under independence."""
    count_product = col("devices_a").cast("double") * col("devices_b")
    return pair_counts(profiles, min_shared).withColumn(
        "lift", col("shared") * float(profiles.count()) / count_product
    )


def _block_products(profiles: DataFrame) -> DataFrame:
    """Return (segment_a, segment_b, shared) for the nonzero entries above the diagonal of each block's product.

    The helpers are nested so they are serialized with the task and executors do not need this package installed.
    """

    def multiply_block(code_lists: pa.ListArray) -> Iterator[pa.RecordBatch]:
        """Compute the product row by row, counting the codes that follow each code in the sorted lists."""
        entries = code_lists.flatten()
        vocab = entries.unique().sort()
        code_ids = pc.index_in(entries, vocab).to_numpy()
        lengths = code_lists.value_lengths().to_numpy()
        # For each position in the flattened array, count the remaining elements in the same list.
        num_following = (
            np.repeat(np.cumsum(lengths), lengths) - np.arange(len(code_ids)) - 1
        )
        positions_by_code = np.split(
            np.argsort(code_ids, kind="stable"), np.cumsum(np.bincount(code_ids))[:-1]
        )
        buffer, buffered_rows = [], 0
        for code_id, positions in enumerate(positions_by_code):
            spans = num_following[positions]
            # Build one index array covering everything after each occurrence of this code, up to the end of its list.
            suffix_indices = np.repeat(
                positions + 1 - (np.cumsum(spans) - spans), spans
            ) + np.arange(spans.sum())
            paired_ids, shared_counts = np.unique(
                code_ids[suffix_indices], return_counts=True
            )
            buffer.append(
                np.stack([np.full(len(paired_ids), code_id), paired_ids, shared_counts])
            )
            buffered_rows += len(paired_ids)
            if buffered_rows >= OUTPUT_BATCH_ROWS or code_id == len(vocab) - 1:
                ids_a, ids_b, counts = np.concatenate(buffer, axis=1)
                columns = {
                    "segment_a": vocab.take(ids_a),
                    "segment_b": vocab.take(ids_b),
                    "shared": counts,
                }
                yield pa.record_batch(columns)
                buffer, buffered_rows = [], 0

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, num_entries = [], 0
        for batch in batches:
            block.append(batch.column(0))
            num_entries += len(block[-1].flatten())
            if num_entries >= BLOCK_ENTRIES:
                yield from multiply_block(pa.concat_arrays(block))
                block, num_entries = [], 0
        if num_entries:
            yield from multiply_block(pa.concat_arrays(block))

    sorted_codes = profiles.filter(size("segment_list") > 1).select(
        sort_array("segment_list").alias("codes")
    )
    return sorted_codes.mapInArrow(
        process_partition, "segment_a string, segment_b string, shared bigint"
    )
