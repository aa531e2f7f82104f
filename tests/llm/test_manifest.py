from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, struct, when

from audiloom.llm.manifest import (
    LEAF_FIELDS,
    MANIFEST_COLUMNS,
    audit_delivery,
    build_manifest,
    diff_against_manifest,
    verify_proofs,
)
from audiloom.llm.queries import dataset_manifest
from audiloom.llm.tables import read_table
from audiloom.sources.literals import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_and_check_extra_columns,
    documents,
    prose,
    with_edge_case_rows,
)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_merkle_tree(nodes):
    """Return the Merkle root of the given leaf hashes and the inclusion proof for each leaf."""
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf_idx, proof in enumerate(proofs):
            node_idx = leaf_idx >> len(proof)
            proof.append(
                f"{nodes[node_idx - 1]}."
                if node_idx % 2
                else "." + "".join(nodes[node_idx + 1 : node_idx + 2])
            )
        nodes = [digest(*nodes[start : start + 2]) for start in range(0, len(nodes), 2)]
    return nodes[0], proofs


def reference_manifest(docs):
    leaves_by_lang = {}
    for row in docs.select(*LEAF_FIELDS).collect():
        leaf = digest(
            *(
                "-" if value is None else f"{len(str(value).encode())}:{value}"
                for value in row
            )
        )
        leaves_by_lang.setdefault((row.lang is not None, row.lang), []).append(
            (row.doc_id is not None, row.doc_id, leaf)
        )
    subtrees = {
        lang: reference_merkle_tree([leaf for *_, leaf in sorted(rows)])
        for lang, rows in sorted(leaves_by_lang.items())
    }
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees.values()]
    )
    return Counter(
        (
            doc_id,
            lang[1],
            position,
            leaf,
            subroot,
            root,
            *leaf_proofs[position],
            *subroot_proof,
        )
        for (lang, (subroot, leaf_proofs)), subroot_proof in zip(
            subtrees.items(), subroot_proofs
        )
        for position, (_, doc_id, leaf) in enumerate(sorted(leaves_by_lang[lang]))
    )


def count_flattened_rows(rows):
    return Counter((*row[:6], *row.proof) for row in rows)


def make_multilingual_docs(spark, counts_by_lang):
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    rows = [(i * 37 % 1009 - 500, prose(i, 5), lang) for i, lang in enumerate(langs)]
    return documents(spark, rows).withColumn("lang", col("source"))


@pytest.mark.parametrize("band_levels", [2, 8])
def test_manifest_matches_reference_for_boundary_tree_sizes(spark, band_levels):
    docs = make_multilingual_docs(
        spark,
        {
            "en": 257,
            None: 1,
            "": 2,
            "Z": 3,
            "é": 4,
            "de": 5,
            "😀": 16,
            "￿": 17,
            "fr": 63,
        },
    )
    assert count_flattened_rows(
        build_manifest(docs, band_levels=band_levels).collect()
    ) == reference_manifest(docs)


def test_manifest_includes_edge_case_rows_and_passthrough_columns(spark):
    docs = documents(spark, with_edge_case_rows([(1, "same", None)] * 40))
    manifest_rows = collect_and_check_extra_columns(
        build_manifest(
            docs.withColumn("leaf", lit(0)), keep=[*CONFLICTING_COLUMNS, "leaf"]
        )
    )
    assert count_flattened_rows(manifest_rows) == reference_manifest(docs)


def test_single_leaf_equals_root_and_empty_input_returns_empty_manifest(spark):
    docs = documents(spark, [(1, "only")])
    (row,) = verify_proofs(build_manifest(docs), col("leaf")).collect()
    assert (
        row.leaf
        == row.subroot
        == row.root
        == digest("1:1", "3:web", "2:en", "1:4", "4:only")
    )
    assert row.proof == [] and row.verified
    empty_df = build_manifest(docs.limit(0))
    assert empty_df.collect() == [] and tuple(empty_df.columns) == MANIFEST_COLUMNS


def test_changing_any_field_fails_verification_for_that_row_only(spark):
    docs = documents(
        spark, [(doc_id, "" if doc_id == 4 else prose(doc_id)) for doc_id in range(11)]
    )
    # Simulate tampering by changing one field in each of the first five rows.
    changes = dict(zip(LEAF_FIELDS, [99, "books", "de", 0, None]))
    fields = (
        when(col("doc_id") == doc_id, lit(value)).otherwise(col(name)).alias(name)
        for doc_id, (name, value) in enumerate(changes.items())
    )
    audit_rows = audit_delivery(docs.withColumn("received", struct(*fields))).collect()
    assert {row.doc_id for row in audit_rows if not row.verified} == set(range(5))
    expected_proof_hashes = {
        row[0]: digest(*row[6:])
        for row in (
            [str(x).strip(".") for x in row] for row in reference_manifest(docs)
        )
    }
    assert {
        str(row.doc_id): row.proof_sha256 for row in audit_rows
    } == expected_proof_hashes


def test_forged_proofs_and_roots_do_not_verify(spark):
    # Synthetic forgeries: proof steps that ignore the leaf, missing steps, and a valid proof for a different root.
    left = digest("left")
    right = digest("right")
    forged = digest("forged")
    root = digest(left, right)
    rows = [(left, [f".{right}"], root), (forged, [f".{right}"], digest(forged, right))]
    rows += [
        (forged, proof, root)
        for proof in ([left + right], [".", left + right], [None], [], None)
    ]
    proofs_df = create_local_df(
        spark, rows, "leaf string, proof array<string>, root string"
    )
    assert [
        row.verified for row in verify_proofs(proofs_df, col("leaf")).collect()
    ] == [True] * 2 + [False] * 5
    assert [
        row.verified
        for row in verify_proofs(proofs_df.drop("root"), col("leaf"), root).collect()
    ] == [True] + [False] * 6


def test_saved_manifest_verifies_sample_and_reports_changes(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    dataset_manifest(spark, data_dir).write.parquet(str(tmp_path / "manifest"))
    docs = read_table(spark, data_dir, "documents")
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    assert count_flattened_rows(manifest_df.collect()) == reference_manifest(docs)
    assert (
        verify_proofs(docs.join(manifest_df.drop("lang"), "doc_id"))
        .filter("verified")
        .count()
        == docs.count()
    )

    modified_df = docs.filter("doc_id != 1").withColumn(
        "text", when(col("doc_id") != 2, col("text"))
    )
    diff_df = diff_against_manifest(
        modified_df.union(docs.filter("doc_id = 3")), manifest_df
    )
    assert dict(diff_df.collect()) == {1: "removed", 2: "altered", 3: "added"}
