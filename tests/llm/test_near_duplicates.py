"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows_null_safe,
    generate_text,
    with_conflicting_columns,
)
from wakeline.llm import bottom_k, near_duplicates
from wakeline.llm.bottom_k import SimilarityConfig, find_tile_components
from wakeline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def build_shingle_set(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_duplicate_groups(rows, width=5):
    shingle_sets = [build_shingle_set(text, width) for _, text in rows]
    group_ids = np.arange(len(rows))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            group_ids[group_ids == group_ids[j]] = group_ids[i]
    for (doc_id, _), shingles, group_id in zip(rows, shingle_sets, group_ids):
        member_ids = [
            rows[member][0] for member in np.flatnonzero(group_ids == group_id)
        ]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, len(shingles), min_id, doc_id == min_id


def apply_random_edits(text, edit_count, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), edit_count):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def fill_template(seed, replacement_count=6):
    """Return a fixed 200-word template with some words replaced by tokens unique to the seed."""
    words = generate_text(0, 200).split()
    for position in random.Random(seed).sample(range(200), replacement_count):
        words[position] = f"own{seed}x{position}"
    return " ".join(words)


def make_tile(texts, similarity):
    """Build a tile in which each text is its own group and all texts share one posting list."""
    texts, all_true = pa.array([text.encode() for text in texts]), [True] * len(texts)
    sizes, sketches = similarity.sketch(texts).flatten()
    metadata = {
        "label": range(len(texts)),
        "listed": [[0]] * len(texts),
        "is_probe": all_true,
        "is_target": all_true,
    }
    return pa.table(
        {"text": texts, "n_shingles": sizes, "sketch": sketches, **metadata}
    )


WORDS = generate_text(0, 400).split()

EDGE_CASE_ROWS = [
    # A transitive chain: adjacent texts share exactly 80 of 100 shingles, except the last pair (79 of 101).
    *(
        (50 - start // 10, " ".join(WORDS[start : start + 94]))
        for start in (0, 10, 20, 30, 41)
    ),
    (1, "Two Words"),
    (2, " two\x0b\twords\n"),
    (3, "two\xa0words"),
    (4, "É"),
    (5, "é"),
    (6, None),
    (7, ""),
    (8, " \n"),
    *[(9, generate_text(1, 30))] * 3,
    (9, generate_text(1, 31)),
    (9, generate_text(2, 30)),
    (None, generate_text(2, 30)),
    (None, generate_text(3, 30)),
    (None, None),
    (11, generate_text(4, 100_000)),
    (10, apply_random_edits(generate_text(4, 100_000), 500, seed=0)),
]


def test_edge_case_groups_match_brute_force(spark):
    groups = near_duplicate_groups(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "kept")
    )
    assert sort_rows_null_safe(groups.collect()) == sort_rows_null_safe(
        list(brute_force_duplicate_groups(EDGE_CASE_ROWS))
    )


def test_splitting_large_groups_into_blocks_preserves_matches_near_threshold(spark):
    texts = [
        apply_random_edits(generate_text(0, 120), 1 + seed % 4, seed)
        for seed in range(200)
    ]
    texts += [
        f"{generate_text(1, 60)} {generate_text(seed + 2, 2 + seed % 25)}"
        for seed in range(150)
    ]
    texts += [generate_text(0, 120)[::-1]] * 150
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    expected = list(brute_force_duplicate_groups(rows, width=4))
    assert 50 < sum(is_kept for *_, is_kept in expected) < 300
    groups = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(shingle_words=4), block_bytes=30_000
    )
    assert sort_rows_null_safe(groups.collect()) == sort_rows_null_safe(expected)


def test_prunes_most_templated_texts_from_posting_lists_without_losing_matches(
    spark, monkeypatch
):
    original_linkable = near_duplicates._linkable
    node_counts = []

    def linkable_spy(postings, *args):
        remaining = original_linkable(postings, *args)
        node_counts.extend(
            df.select("node").distinct().count() for df in (postings, remaining)
        )
        return remaining

    monkeypatch.setattr(near_duplicates, "_linkable", linkable_spy)
    monkeypatch.setattr(near_duplicates, "_BLOCKS_PER_PAGE", 3)
    texts = [fill_template(seed, 6 if seed % 20 else 3) for seed in range(400)]
    # With 49 extra words, 197 of 246 shingles are shared, just meeting the threshold. With 50, the pair falls below it.
    texts += [
        f"{texts[seed]} {generate_text(seed, 49 + seed % 2)}" for seed in range(1, 21)
    ]
    rows = list(enumerate(texts))
    groups = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(shingle_words=4), block_bytes=60_000
    )
    assert sort_rows_null_safe(groups.collect()) == sort_rows_null_safe(
        list(brute_force_duplicate_groups(rows, width=4))
    )
    assert node_counts[0] == len(rows) > 2.5 * node_counts[1]


@pytest.mark.parametrize("size", [400, 800, 1600])
def test_templated_texts_average_less_than_one_exact_comparison_each(size, monkeypatch):
    are_linked = bottom_k._ShingleSets.are_linked
    comparisons = []
    similarity = SimilarityConfig(shingle_words=4)
    monkeypatch.setattr(
        bottom_k._ShingleSets,
        "are_linked",
        lambda *args: comparisons.extend(args[2]) or are_linked(*args),
    )
    find_tile_components(
        make_tile([fill_template(seed) for seed in range(size)], similarity), similarity
    )
    assert len(comparisons) < size


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_bitmap_filter_has_no_false_negatives(percent):
    similarity = SimilarityConfig(shingle_words=1, percent=percent)
    texts = [
        " ".join(WORDS[start : start + length])
        for start in range(12)
        for length in (1, 4, 5, 9, 45, 90, 380)
    ]
    tile = make_tile(texts, similarity)
    shingle_sets = [build_shingle_set(text, 1) for text in texts]
    bitmaps = bottom_k._ParityBitmaps(
        tile["text"], tile["n_shingles"].to_numpy(), similarity
    )
    for probe, left in enumerate(shingle_sets):
        matches = np.flatnonzero(
            [
                100 * len(left & right) >= percent * len(left | right)
                for right in shingle_sets
            ]
        )
        assert bitmaps.may_link(probe, matches).all()


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [
        0,
        0,
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
        10,
        46,
        47,
    ]
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sketch_contains_bottom_k_shingle_hashes():
    similarity = SimilarityConfig(shingle_words=2, sketch_size=8)
    actual = similarity.sketch(pa.array([" ".join(WORDS[:50]).encode()])).to_pylist()[0]
    shingle_hashes = [
        similarity.hashes(" ".join(pair).encode()).item()
        for pair in zip(WORDS[:49], WORDS[1:])
    ]
    assert actual == {"n_shingles": 49, "sketch": sorted(shingle_hashes)[:8]}


@pytest.mark.parametrize(
    ("other_text", "other_sketch", "other_list", "is_linked"),
    [
        (generate_text(0, 100), range(64), 0, True),
        (generate_text(0, 100), range(64), 1, False),
        (generate_text(0, 100), range(-40, 24), 0, False),
        (generate_text(1, 100), range(64), 0, False),
    ],
    ids=["linked", "no_common_list", "low_estimate", "not_verified"],
)
def test_match_requires_shared_posting_list_and_high_estimated_and_exact_similarity(
    other_text, other_sketch, other_list, is_linked
):
    tile = {
        "label": [b"a", b"b"],
        "text": [generate_text(0, 100).encode(), other_text.encode()],
        "sketch": [list(range(64)), list(other_sketch)],
        "listed": [[0], [other_list]],
        "n_shingles": [96, 96],
        "is_probe": [True, True],
        "is_target": [True, True],
    }
    assert list(find_tile_components(pa.table(tile), SimilarityConfig())) == [
        0,
        0 if is_linked else 1,
    ]
