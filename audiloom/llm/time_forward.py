"""Merkle trees built with time-forward processing (Chiang et al., 1995), which replaces lookups with message passing.

A node's key is (tree, end, level), where `end` is the exclusive end of the leaf range that a full node would cover.
In key order, every child precedes its parent. The forward pass visits keys in ascending order, and each node sends
its digest to its parent. The backward pass visits them in descending order, and each node sends proofs to its children.

Messages are held in an external priority queue. Most are in a materialized table, read in key order through Spark's
external sort; a per-task heap holds those sent during the pass and never exceeds two messages per level. For
parallelism, the levels are split into bands, within which subtrees exchange no messages.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from heapq import heappop, heappush
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    desc,
    isnull,
    length,
    lit,
    shiftright,
    split,
    when,
)

from audiloom.operators.frames import union_all
from audiloom.session import get_shuffle_partitions
from audiloom.sources.scratch import materialize

LEVELS_PER_BAND = 8
# A proof step is the parent's hash input, with this placeholder replacing the digest of the child on the path.
SELF_PATH = "."

_NODE_KEY = ["tree", "end", "level"]
_NODE_SCHEMA = "tree bigint, end bigint, level bigint, height bigint, digest string, left string, right string"
_NODE_TYPES = 4 * [pa.int64()] + 3 * [pa.string()]
_NODES_PER_BATCH = 10_000


class MerkleForest:
    """Merkle trees over materialized `leaves` of (tree, size, position, digest, payload), with zero-based positions.

    A parent is the SHA-256 of its children's concatenated hex digests; a last node without a sibling is hashed
    alone. The root of a single-leaf tree is that leaf. The constructor runs the forward pass, one job per band.
    """

    def __init__(self, leaves: DataFrame, band_levels: int = LEVELS_PER_BAND):
        if not 1 <= band_levels <= 20:
            raise ValueError("a band has between 1 and 20 levels")
        height = (
            when(col("size") > 1, length(F.bin(col("size") - 1)))
            .otherwise(0)
            .cast("long")
        )
        node_columns = {
            "end": col("position") + 1,
            "level": lit(0).cast("long"),
            "height": height,
        }
        self._leaves = leaves.withColumns(node_columns).select(
            *_NODE_KEY, "height", "digest", "payload"
        )
        self._band_levels = band_levels
        self._bands: dict[int, DataFrame] = {}
        lower_nodes = self._leaves
        max_height = self._leaves.agg(F.max("height")).first()[0]
        for base_level in range(0, max_height or 0, band_levels):
            senders = lower_nodes.filter(
                (col("level") == base_level) & (col("height") > base_level)
            )
            queue = self._by_subtree(
                senders.select(*_NODE_KEY, "height", "digest"), base_level
            ).sortWithinPartitions(*_NODE_KEY)
            nodes = queue.mapInArrow(
                partial(_forward_pass, base_level + band_levels), _NODE_SCHEMA
            )
            lower_nodes = self._bands[base_level] = materialize(nodes, "tree-nodes")

    def roots(self) -> DataFrame:
        """Return the node key and `digest` of each tree's root."""
        root_dfs = (
            nodes.filter(col("level") == col("height"))
            for nodes in (self._leaves, *self._bands.values())
        )
        return union_all(df.select(*_NODE_KEY, "digest") for df in root_dfs)

    def proofs(self, roots: DataFrame) -> DataFrame:
        """Run the backward pass and return (position, digest, payload, top, proof) per leaf; `top` is the root digest.

        `roots` holds the forest's roots, each with a `proof` to append after the steps within its tree.
        Only proofs at band boundaries are shuffled; leaf proofs are built in the final task.
        """
        messages = roots.select(
            *_NODE_KEY,
            col("digest").alias("top"),
            array_join("proof", " ").alias("suffix"),
        )
        for base_level in sorted(self._bands.keys() - {0}, reverse=True):
            in_band = col("level") > base_level
            propagated = self._sweep_back(messages.filter(in_band), base_level).select(
                *messages.columns
            )
            messages = materialize(
                messages.filter(~in_band).unionByName(propagated), "proof-suffixes"
            )
        proof = array_remove(split("suffix", " "), "").alias("proof")
        return self._sweep_back(messages, 0).select(
            (col("end") - 1).alias("position"), "digest", "payload", "top", proof
        )

    def _sweep_back(self, messages: DataFrame, base_level: int) -> DataFrame:
        """Propagate proof suffixes down through one band and return the nodes at `base_level` with their suffixes."""
        if base_level:
            lower_nodes = self._bands[base_level - self._band_levels]
            queue = lower_nodes.filter(
                (col("level") == base_level) & (col("height") > base_level)
            ).select(*_NODE_KEY)
        else:
            queue = self._leaves.drop("height")
        queue = queue.unionByName(messages, allowMissingColumns=True)
        output_schema = queue.schema
        queue = queue.withColumns({"left": lit(""), "right": lit("")})
        if base_level in self._bands:
            queue = queue.unionByName(
                self._bands[base_level].select(*_NODE_KEY, "left", "right"),
                allowMissingColumns=True,
            )
        sort_order: list[Column] = [*map(desc, _NODE_KEY), isnull("suffix")]
        return (
            self._by_subtree(queue, base_level)
            .sortWithinPartitions(*sort_order)
            .mapInArrow(_backward_pass, output_schema)
        )

    def _by_subtree(self, queue: DataFrame, base_level: int) -> DataFrame:
        subtree = shiftright(col("end") - 1, base_level + self._band_levels)
        return queue.repartition(
            get_shuffle_partitions(queue.sparkSession), "tree", subtree
        )


def _rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(
        *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in columns),
        strict=True,
    )


def _parent_message(tree: int, end: int, level: int, height: int, digest: str) -> tuple:
    """Build a message to the parent. It sorts by parent key, then by the node's `end`, so the left child is first."""
    span = 2 << level
    return (tree, -(-end // span) * span, level + 1), end, height, digest


def _build_nodes_bottom_up(messages: Iterator[tuple], ceiling: int) -> Iterator[tuple]:
    """Yield the nodes up to level `ceiling`, given the sorted messages from the nodes below the band."""
    heap, next_message = [], next(messages, None)
    while heap or next_message:
        while next_message and (not heap or next_message[0] <= heap[0][0]):
            heappush(heap, next_message)
            next_message = next(messages, None)
        node_key, _, height, left = heappop(heap)
        right = heappop(heap)[-1] if heap and heap[0][0] == node_key else ""
        digest = sha256((left + right).encode()).hexdigest()
        yield *node_key, height, digest, left, right
        if node_key[-1] < min(height, ceiling):
            heappush(heap, _parent_message(*node_key, height, digest))


def _forward_pass(
    ceiling: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    messages = (
        _parent_message(*row)
        for batch in batches
        for row in _rows(batch, *_NODE_KEY, "height", "digest")
    )
    for nodes in batched(_build_nodes_bottom_up(messages, ceiling), _NODES_PER_BATCH):
        columns = list(map(pa.array, zip(*nodes, strict=True), _NODE_TYPES))
        yield pa.record_batch(
            columns, [*_NODE_KEY, "height", "digest", "left", "right"]
        )


def _backward_pass(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate proof suffixes from parents to children and yield the receiving nodes at the base of the band.

    Input rows are stored messages, internal nodes or receivers. Keys are negated so the heap pops the largest first.
    """
    heap = []
    for batch in batches:
        received = {"top": [], "suffix": []}
        for tree, end, level, left, right, root_digest, suffix in _rows(
            batch, *_NODE_KEY, "left", "right", "top", "suffix"
        ):
            if suffix is not None:
                heappush(heap, (-tree, -end, -level, root_digest, suffix))
                continue
            *_, root_digest, suffix = heappop(heap)
            if left:
                heappush(
                    heap,
                    (
                        -tree,
                        (1 << level - 1) - end,
                        1 - level,
                        root_digest,
                        f"{SELF_PATH}{right} {suffix}",
                    ),
                )
            else:
                received["top"].append(root_digest)
                received["suffix"].append(suffix)
            if right:
                heappush(
                    heap,
                    (
                        -tree,
                        -end,
                        1 - level,
                        root_digest,
                        f"{left}{SELF_PATH} {suffix}",
                    ),
                )
        receivers = batch.filter(
            pc.and_(pc.equal(batch["left"], ""), batch["suffix"].is_null())
        )
        receivers = receivers.drop_columns(["left", "right", *received])
        for name, values in received.items():
            receivers = receivers.append_column(name, pa.array(values, pa.string()))
        yield receivers
