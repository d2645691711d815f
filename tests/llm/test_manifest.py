import hashlib

import pytest
from pyspark.sql.functions import col, length

from cabinetry.llm import manifest
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, add_conflicting_columns


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_leaf_hash(row):
    doc_id, text, lang, source, n_chars = row
    fields = [
        None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)
    ]
    return sha256(
        "".join("-" if f is None else f"{len(f.encode())}:{f}" for f in fields)
    )


def build_merkle_tree(nodes):
    """Return the Merkle root of the nodes and an inclusion proof for each node."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + 8] for start in range(0, len(nodes), 8)]
        for proof, pos in zip(proofs, positions):
            group = groups[pos // 8]
            proof.append(("".join(group[: pos % 8]), "".join(group[pos % 8 + 1 :])))
        nodes, positions = [sha256("".join(group)) for group in groups], [
            pos // 8 for pos in positions
        ]
    return nodes[0], proofs


def expected_manifest(rows):
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    entries = [
        sorted(
            (row[0] is not None, row[0] or 0, compute_leaf_hash(row))
            for row in rows
            if row[2] == lang
        )
        for lang in langs
    ]
    subtrees = [
        build_merkle_tree([leaf for *_, leaf in lang_entries])
        for lang_entries in entries
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (doc_id if has_id else None, lang, leaf, subroot, root, proof + subroot_proof)
        for lang, lang_entries, (subroot, proofs), subroot_proof in zip(
            langs, entries, subtrees, subroot_proofs
        )
        for (has_id, doc_id, leaf), proof in zip(lang_entries, proofs)
    ]


def assert_manifest(docs, rows, **options):
    manifest_df = manifest.build_manifest(docs, **options)
    is_valid_proof = manifest.compute_root_from_proof(col("leaf"), col("proof")) == col(
        "root"
    )
    actual = manifest_df.withColumn("folds", is_valid_proof).collect()

    assert all(row.folds for row in actual)
    entries = [(*row[:5], [tuple(step) for step in row.proof]) for row in actual]
    assert sorted(entries, key=repr) == sorted(expected_manifest(rows), key=repr)


def test_sample_manifest_matches_brute_force(spark, sample):
    assert_manifest(
        spark.read.parquet(f"{sample.dir}/documents.parquet"), sample["documents"]
    )


def test_builds_proofs_across_partitions_for_incomplete_trees_of_varying_depth(spark):
    sizes = [1, 2, 7, 8, 9, 63, 64, 65, 73, 512, 513, 601, 4097]
    langs = [f"l{size}" for size in sizes for _ in range(size)] + [
        f"m{n}" for n in range(70)
    ]
    rows = [(i * 7919 % 10_007, "text", lang, None, 4) for i, lang in enumerate(langs)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_manifest(
        session.createDataFrame(rows, DOCUMENTS_SCHEMA), rows, partition_levels=1
    )


def test_handles_edge_case_rows_duplicates_and_conflicting_columns(spark):
    langs = [None, "", "+", "Z", "a", "é", "￿", "😀"]
    rows = [
        (i - 5, text, langs[i % 8], text, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, None, None, None, None),
        (None, "-", None, "", -1),
        (3, "tie", "a", None, 0),
    ]
    rows += [(3, "other tie", "a", None, 0), (99, "long " * 1_000_000, "a", None, 0)]
    rows += [rows[0]] * 20
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    assert_manifest(
        add_conflicting_columns(docs, "leaf", "tree", "entry", "proof"), rows
    )


@pytest.mark.parametrize("rows", [[], [(1, "only", "en", "s", 4)]])
def test_empty_input_has_no_root_and_single_leaf_is_root(spark, rows):
    manifest_df = manifest.build_manifest(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), length("text")
    )
    assert manifest_df.collect() == [
        (1, "en", *[compute_leaf_hash(row)] * 3, [], 4) for row in rows
    ]


def test_changed_added_and_forged_rows_fail_verification(spark, tmp_path):
    rows = [(i, f"text {i}", "en", None, 6) for i in range(20)]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    manifest.main([str(tmp_path), f"{tmp_path}/manifest"])
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")

    forged_row = (3, "forged", "en", None, 6)
    rows_to_verify = [
        rows[0],
        rows[0],
        (1, "Text 1", "en", None, 6),
        (77, "text 2", "en", None, 6),
        forged_row,
    ]
    tampered_df = manifest_df.replace(
        compute_leaf_hash(rows[3]), compute_leaf_hash(forged_row), "leaf"
    )
    result_df = manifest.verify_documents(
        spark.createDataFrame(rows_to_verify, DOCUMENTS_SCHEMA),
        tampered_df,
        manifest_df.first().root,
    )
    assert sorted(result_df.select("doc_id", "verified").collect()) == [
        (0, True),
        (0, True),
        (1, False),
        (3, False),
        (77, False),
    ]


def test_diff_reports_removed_added_and_changed_rows(spark, tmp_path):
    rows = [(i, f"text {i}", "en", None, 6) for i in (0, 1, 2, 3, 3, 3, None)]
    new_rows = [
        rows[0],
        (1, "text 1", "de", None, 6),
        rows[3],
        rows[6],
        rows[6],
        (9, *[None] * 4),
    ]
    old_manifest_df = manifest.build_manifest(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    old_manifest_df.write.parquet(f"{tmp_path}/manifest")
    spark.createDataFrame(new_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    manifest.main(
        [str(tmp_path), f"{tmp_path}/out", "--changes-since", f"{tmp_path}/manifest"]
    )

    assert {
        row[0]: row[1:] for row in spark.read.parquet(f"{tmp_path}/out").collect()
    } == {
        1: (1, 1, "changed"),
        2: (1, 0, "removed"),
        3: (2, 0, "removed"),
        9: (0, 1, "added"),
        None: (0, 1, "added"),
    }
    stored_df = add_conflicting_columns(
        spark.read.parquet(f"{tmp_path}/manifest"), "gain", "change"
    )
    assert manifest.compare_manifests(stored_df, stored_df).collect() == []
    assert (
        manifest.compare_manifests(stored_df.limit(0), stored_df.limit(0)).collect()
        == []
    )
