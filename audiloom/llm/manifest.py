"""A Merkle manifest: one root digest that commits to a whole dataset, and a short inclusion proof for every row.

Each language has its own Merkle tree, so it can be shipped and verified independently. A top-level tree combines
their subroots. Given a trusted root, a row can be verified from the row and its proof alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    struct,
    when,
)

from audiloom.llm.columns import named
from audiloom.llm.joins import lookup
from audiloom.llm.time_forward import LEVELS_PER_BAND, SELF_PATH, MerkleForest
from audiloom.operators.ranking import with_rows_before
from audiloom.sources.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MANIFEST_COLUMNS = ("doc_id", "lang", "position", "leaf", "subroot", "root", "proof")


def leaf_digest(row: Column | None = None) -> Column:
    """Return the SHA-256 of a document's fields, each encoded as `<byte length>:<value>`, or as `-` if null.

    Fields come from the struct `row` if given, otherwise from top-level columns. Text is hashed as stored, even if
    it is invalid UTF-8.
    """
    values = (
        (col(name) if row is None else row[name]).cast("string") for name in LEAF_FIELDS
    )
    encoded = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def build_manifest(
    docs: DataFrame, keep: Sequence[str] = (), band_levels: int = LEVELS_PER_BAND
) -> DataFrame:
    """Return one row per document with `MANIFEST_COLUMNS`, followed by the columns in `keep`. Text is never shuffled.

    Languages are ordered bytewise and their leaves by `doc_id`, both with nulls first. Ties on id are broken by
    digest, and each duplicate row gets its own leaf. Null and empty values have different digests.
    Empty input gives an empty manifest. Only `LEAF_FIELDS` are hashed, and `keep` columns whose names collide with
    a manifest column are dropped.
    """
    keep = [name for name in keep if name.lower() not in MANIFEST_COLUMNS]
    passthrough_cols = (named(name).alias(f"kept_{i}") for i, name in enumerate(keep))
    digests = docs.select(
        struct(col("lang").alias("lang")).alias("part"),
        leaf_digest().alias("digest"),
        struct("doc_id", "lang", *passthrough_cols).alias("payload"),
        monotonically_increasing_id().alias("arrival"),
    )
    leaves, num_trees = _assign_tree_positions(materialize(digests, "leaf-digests"))
    language_trees = MerkleForest(leaves, band_levels)

    position_cols = {
        "tree": lit(0).cast("long"),
        "size": lit(num_trees),
        "position": col("tree"),
    }
    subroots = (
        language_trees.roots()
        .withColumn("payload", struct("tree", "end", "level"))
        .withColumns(position_cols)
    )
    top_tree = MerkleForest(materialize(subroots, "subroots"), band_levels)
    root_df = top_tree.roots().withColumn("proof", array().cast("array<string>"))
    root = root_df.agg(F.max("digest")).first()[0]

    return language_trees.proofs(
        top_tree.proofs(root_df).select("payload.*", "digest", "proof")
    ).select(
        "payload.doc_id",
        "payload.lang",
        "position",
        col("digest").alias("leaf"),
        col("top").alias("subroot"),
        lit(root).cast("string").alias("root"),
        "proof",
        *(col(f"payload.kept_{i}").alias(name) for i, name in enumerate(keep)),
    )


def verify_proofs(
    df: DataFrame, leaf: Column | None = None, trusted_root: str | None = None
) -> DataFrame:
    """Add `folded_root`, the root recomputed from each row's `proof`, and `verified`: whether it is `trusted_root`.

    Without `trusted_root`, the `root` column is used. That detects corruption, but not a sender who also replaces
    the root and proof. The fold starts from `leaf`, by default the digest of the row's own fields. Verification
    fails if the proof is missing, or if a step omits its child digest, since such a proof would match any row.
    """

    def hash_parent(digest: Column, step: Column) -> Column:
        return when(
            step.contains(SELF_PATH), sha2(replace(step, lit(SELF_PATH), digest), 256)
        )

    folded = df.withColumn(
        "folded_root",
        aggregate("proof", leaf_digest() if leaf is None else leaf, hash_parent),
    )
    expected_root = col("root") if trusted_root is None else lit(trusted_root)
    return folded.withColumn(
        "verified", coalesce(col("folded_root") == expected_root, lit(False))
    )


def siblings_digest(proof: Column) -> Column:
    """Return the SHA-256 of the sibling digests in a proof, in leaf-to-root order."""
    return sha2(replace(array_join(proof, ""), lit(SELF_PATH)), 256)


def audit_delivery(docs: DataFrame, received_col: str = "received") -> DataFrame:
    """Build a manifest of `docs` and verify each row's copy in the struct column `received_col` against its root.

    Return doc_id, leaf, subroot, root and proof_sha256 for the original, and folded_root and verified for the copy.
    """
    manifest = build_manifest(
        docs.withColumn("presented", leaf_digest(named(received_col))),
        keep=["presented"],
    )
    checked = verify_proofs(manifest, col("presented")).withColumn(
        "proof_sha256", siblings_digest(col("proof"))
    )
    return checked.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def diff_against_manifest(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return (doc_id, change) for every id whose rows differ from the manifest: `added`, `removed` or `altered`.

    Unlike inclusion proofs, this also detects missing rows. Duplicates are counted, and null is treated as its own id.
    """
    expected = manifest.select("doc_id", "leaf", lit(-1).alias("surplus"))
    combined = expected.union(docs.select("doc_id", leaf_digest(), lit(1)))
    mismatched = (
        combined.groupBy("doc_id", "leaf")
        .agg(F.sum("surplus").alias("surplus"))
        .filter(col("surplus") != 0)
    )
    change = (
        when(F.min("surplus") > 0, "added")
        .when(F.max("surplus") < 0, "removed")
        .otherwise("altered")
    )
    return mismatched.groupBy("doc_id").agg(change.alias("change"))


def _assign_tree_positions(digests: DataFrame) -> tuple[DataFrame, int]:
    """Return the leaves with their `tree`, tree `size` and `position`, along with the number of trees.

    Positions come from one range-partitioned sort, which splits even a heavily skewed language or duplicate row
    across partitions.
    """
    sizes = digests.groupBy("part").agg(count("*").alias("size"))
    trees = with_rows_before(sizes, col("part")).withColumnRenamed(
        "rows_before", "tree"
    )
    trees = with_rows_before(trees, col("part"), weight=col("size")).withColumnRenamed(
        "rows_before", "first"
    )
    ordered = with_rows_before(
        digests, *map(col, ("part", "payload.doc_id", "digest", "arrival"))
    )
    joined = lookup(ordered, trees, ["part"], "arrival", "inner")
    position = (col("rows_before") - col("first")).alias("position")
    return (
        materialize(
            joined.select("tree", "size", position, "digest", "payload"), "leaves"
        ),
        sizes.count(),
    )
