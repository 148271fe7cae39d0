"""Test Merkle manifests against a pure Python reference, using synthetic rows and simulated tampering."""

import hashlib
from collections import Counter
from dataclasses import replace
from itertools import batched

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows_null_safe,
    generate_text,
    with_conflicting_columns,
)
from wakeline.llm.merkle import ManifestLayout, MerkleManifest, proof_to_hex

SOURCE_SIZES = {None: 4, "": 1, "web": 28, "Web": 3, "～": 2, "😀": 10}
ROWS = [
    (
        37 * row_index % 101 - 50 + 1000 * source_index,
        f"text {row_index}\nof {source}",
        "en",
        source,
        row_index,
    )
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for row_index in range(size)
]
EDGE_CASE_ROWS = [
    *[(9001, "twice", "en", "odd", 5)] * 2,
    *[
        (9002, text, None, "odd", None)
        for text in (None, "", "-", "é", generate_text(0, 50_000))
    ],
    (None, "no id", "en", "odd", 5),
]
ALL_ROWS = ROWS + EDGE_CASE_ROWS


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    doc_id, text, lang, source, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def tree(nodes, arity):
    """Return the Merkle root and each leaf's proof path of left and right siblings per level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = list(batched(nodes, arity))
    root, parent_paths = tree([sha256_hex(*group) for group in groups], arity)
    steps = (
        (group[:i], group[i + 1 :], path)
        for group, path in zip(groups, parent_paths)
        for i in range(len(group))
    )
    return root, [
        [("".join(left), "".join(right)), *path] for left, right, path in steps
    ]


def brute_force_proofs(rows, arity):
    """Return (row, leaf hash, source subroot, root, proof path) for each row."""
    trees = []
    for source in sorted(
        {row[3] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    ):
        source_rows = sorted(
            (row for row in rows if row[3] == source),
            key=lambda r: (r[0] is not None, r[0], compute_leaf_hash(r)),
        )
        trees.append(
            (source_rows, *tree([compute_leaf_hash(row) for row in source_rows], arity))
        )
    root, subroot_paths = tree([subroot for _, subroot, _ in trees], arity)
    return [
        (row, compute_leaf_hash(row), subroot, root, path + subroot_path)
        for (source_rows, subroot, paths), subroot_path in zip(trees, subroot_paths)
        for row, path in zip(source_rows, paths)
    ]


def compute_root_from_path(row, path):
    node = compute_leaf_hash(row)
    for left, right in path:
        node = sha256_hex(left, node, right)
    return node


def assert_proofs_valid(manifest, rows):
    actual = manifest.proofs().withColumn("proof", proof_to_hex(col("proof"))).collect()
    reference_proofs = brute_force_proofs(rows, manifest.layout.arity)
    expected = [
        (row[0], *digests, "".join(map("".join, path)))
        for row, *digests, path in reference_proofs
    ]
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(expected)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('manifest')}/corpus"
    docs = with_conflicting_columns(
        documents(spark, ALL_ROWS), "tree", "place", "before", "proof", "copy"
    )
    MerkleManifest.build(docs.repartition(5), ManifestLayout(arity=3), path)
    return MerkleManifest.load(spark, path)


def test_stored_manifest_has_valid_proof_for_every_row(stored):
    assert_proofs_valid(stored, ALL_ROWS)


@pytest.mark.parametrize(
    ("arity", "rows"), [(2, ROWS[:10]), (5, ROWS[:20]), (3, ROWS[:1])]
)
def test_proofs_are_valid_for_other_arities_and_single_leaf(spark, arity, rows):
    assert_proofs_valid(
        MerkleManifest.build(documents(spark, rows), ManifestLayout(arity=arity)), rows
    )


def test_detects_changed_missing_and_added_rows(spark, stored):
    changed = (ROWS[7][0], "forged", *ROWS[7][2:])
    missing = ROWS[4]
    added = (7777, "smuggled", "en", "web", 8)
    tampered_rows = [
        changed,
        added,
        *(row for row in ALL_ROWS if row not in (ROWS[7], missing)),
    ]
    docs = with_conflicting_columns(documents(spark, tampered_rows), "listed")
    results = stored.verify(docs).collect()
    path = next(
        path for row, *_, path in brute_force_proofs(ALL_ROWS, 3) if row == ROWS[7]
    )
    failed = {row.doc_id: row.folded_root for row in results if not row.verified}
    assert len(results) == len(ALL_ROWS) and failed == {
        changed[0]: compute_root_from_path(changed, path),
        missing[0]: None,
    }
    unlisted = stored.unlisted(docs).collect()
    assert {row[:5] for row in unlisted} == {changed, added}
    assert_conflicting_columns_preserved(unlisted)


def test_empty_input_has_no_root_or_proofs(spark):
    manifest = MerkleManifest.build(documents(spark, []))
    assert (manifest.root, manifest.verify(documents(spark, ROWS[:1])).collect()) == (
        None,
        [],
    )


def test_layout_rejects_invalid_arity_or_missing_key_field():
    for settings in ({"arity": 1}, {"fields": ("text", "source")}):
        with pytest.raises(ValueError, match="arity"):
            ManifestLayout(**settings)


def test_changes_since_reports_added_removed_edited_and_duplicated_rows(spark):
    common_rows = [
        (1, "stays", "en", "same", 5),
        (2, "stays", "en", None, 5),
        (None, None, None, "repeats", None),
    ]
    old_rows = [*common_rows, (3, "old", "en", None, 3), (4, "gone", "en", "gone", 4)]
    new_rows = [
        *common_rows,
        (3, "new", "en", None, 3),
        (5, "", "en", "", 0),
        common_rows[2],
        common_rows[2],
    ]
    previous, current, empty = (
        MerkleManifest.build(documents(spark, rows))
        for rows in (old_rows, new_rows, [])
    )
    for manifest, rows in ((previous, old_rows), (empty, []), (current, new_rows)):
        (changes := Counter(new_rows)).subtract(rows)
        expected = [
            (row[0], compute_leaf_hash(row), change)
            for row, change in changes.items()
            if change
        ]
        assert sort_rows_null_safe(
            current.changes_since(manifest).collect()
        ) == sort_rows_null_safe(expected)
    with pytest.raises(ValueError, match="same layout"):
        current.changes_since(replace(previous, layout=ManifestLayout(arity=3)))


def test_replacing_and_removing_sources_matches_full_rebuild(spark, stored, tmp_path):
    replacement_rows = [
        (1, "all that is left", "en", "web", 16),
        *[(2, None, None, "news", None)] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, replacement_rows), "tree")
    stored.with_sources(docs, [None, "😀", "news", "unknown"], f"{tmp_path}/new")
    unchanged_rows = [row for row in ALL_ROWS if row[3] not in (None, "😀", "web")]
    assert_proofs_valid(
        MerkleManifest.load(spark, f"{tmp_path}/new"), unchanged_rows + replacement_rows
    )
    assert stored.with_sources(documents(spark, [])).root == stored.root


def test_key_lookup_returns_one_proof_per_matching_leaf(spark, stored):
    ids = [ROWS[7][0], ROWS[7][0], ROWS[4][0], 9001, None, 7777]
    proofs_df = stored.proofs_of(documents(spark, [(doc_id, None) for doc_id in ids]))
    expected = [
        (leaf, "".join(map("".join, path)))
        for row, leaf, *_, path in brute_force_proofs(ALL_ROWS, 3)
        if row[0] in ids
    ]
    assert sort_rows_null_safe(
        proofs_df.select("leaf", proof_to_hex(col("proof"))).collect()
    ) == sort_rows_null_safe(expected)
    assert stored.proofs_of(documents(spark, [])).collect() == []
