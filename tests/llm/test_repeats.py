"""Test suffix arrays and repeated substring removal against brute-force references."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows_null_safe,
    generate_text,
    with_conflicting_columns,
)
from wakeline.llm.anchors import Anchoring
from wakeline.llm.arrays import lengths_to_offsets
from wakeline.llm.repeats import maximal_repeats, remove_repeated_substrings
from wakeline.llm.suffix_array import EnhancedSuffixArray

PASSAGES = st.lists(st.sampled_from(b"\x00a\xff"), min_size=3, max_size=18).map(bytes)


def brute_force_repeats(texts, min_bytes):
    """Map each maximal repeat (a substring whose left and right contexts both vary) to its start offsets."""
    occurrences = defaultdict(list)
    for i, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_bytes, len(text) + 1):
                occurrences[text[start:end]].append(
                    (start, text[start - 1 : start] or i, text[end : end + 1] or i)
                )
    return {
        substring: sorted(start for start, _, _ in matches)
        for substring, matches in occurrences.items()
        if len({left for _, left, _ in matches}) > 1
        and len({right for _, _, right in matches}) > 1
    }


def brute_force_removal(rows, min_bytes):
    contents = [(text or "").encode() for _, text in rows]
    windows = [
        [content[i : i + min_bytes] for i in range(len(content) - min_bytes + 1)]
        for content in contents
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, text), content, doc_windows in zip(rows, contents, windows):
        repeat_mask = np.zeros(len(content), bool)
        for start in (
            start
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
        ):
            repeat_mask[start : start + min_bytes] = True
        kept_bytes = np.frombuffer(content, np.uint8)[~repeat_mask].tobytes()
        kept_segments = [
            bytes(byte for byte, _ in run)
            for is_removed, run in groupby(zip(content, repeat_mask), lambda x: x[1])
            if not is_removed
        ]
        removed_spans = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, text and "".join(
            segment.decode(errors="ignore") for segment in kept_segments
        ), removed_spans, kept_bytes


def assert_removal_matches_brute_force(result, rows, min_bytes):
    actual = [
        (row.doc_id, row.text, list(map(list, row.removed)), bytes(row.kept_bytes))
        for row in result
    ]
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(
        list(brute_force_removal(rows, min_bytes))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(PASSAGES, st.booleans(), min_size=1, max_size=5), st.integers(1, 3)
)
def test_interval_tree_finds_all_occurrences_of_each_maximal_repeat(
    is_duplicated, min_bytes
):
    texts = list(is_duplicated)
    content = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    index = EnhancedSuffixArray.of(
        content, offsets, np.array(list(is_duplicated.values())), min_bytes
    )
    actual = [
        (
            texts[index.passage[first]][index.start[first] :][:length],
            sorted(index.start[first:end]),
        )
        for length, first, end in index.maximal_repeats(min_bytes)
    ]
    assert sorted(actual) == sorted(
        brute_force_repeats(
            texts + list(filter(is_duplicated.get, texts)), min_bytes
        ).items()
    )


@given(
    st.binary(min_size=30, max_size=30), st.binary(max_size=60), st.binary(max_size=60)
)
def test_window_anchor_is_independent_of_position(window, prefix, suffix):
    anchoring = Anchoring.coarsest(len(window))
    anchors, _, _, window_counts = anchoring.runs(prefix + window + suffix)
    assert window_counts.sum() == len(prefix) + 1 + len(suffix)
    assert (
        np.repeat(anchors, window_counts)[len(prefix)] == anchoring.runs(window)[0][0]
    )


def test_edge_case_removal_matches_brute_force(spark):
    shared_text = generate_text(0, 80)
    repeated_text = generate_text(1, 50)
    rows = [
        (1, f"{generate_text(2, 40)} {shared_text} {generate_text(3, 40)}"),
        (2, f"{shared_text[:300]}#{generate_text(4, 20_000)}#{shared_text[250:]}"),
        (3, f"{repeated_text}|{repeated_text}"),
        (4, "ab" * 100),
        (5, "xy" * 101),
        (6, "z" * 150_000),
        (7, f"<{generate_text(5, 60)[:199]}>"),
        (8, f"[{generate_text(5, 60)[:199]}]"),
        (9, f"é{generate_text(6, 60)}€ and on"),
        (10, f"©{generate_text(6, 60)}₭ and on"),
        *[(11, generate_text(7, 50))] * 2,
        *[(12, "short")] * 2,
        (12, generate_text(8, 50)),
        (None, shared_text),
        (None, None),
        (13, ""),
    ]
    result = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows), "removed")
    ).collect()
    assert_removal_matches_brute_force(result, rows, 200)
    assert_conflicting_columns_preserved(result)


def test_removal_is_exact_when_boilerplate_skews_anchors(spark):
    boilerplate = generate_text(0, 12)
    rows = [
        (
            n,
            generate_text(n + 1, 6, "ab")
            + boilerplate[n % 3 : 39 + n % 40]
            + generate_text(-n - 99, 6, "ab"),
        )
        for n in range(150)
    ]
    assert_removal_matches_brute_force(
        remove_repeated_substrings(
            documents(spark, rows), 40, passages_per_array=8
        ).collect(),
        rows,
        40,
    )


def test_maximal_repeats_lists_every_occurrence_at_full_length(spark):
    passage = generate_text(0, 200)[:1000]
    rows = [
        (1, f"A{passage}B"),
        (2, f"CC{passage}D"),
        (3, f"EEE{passage}"),
        (4, generate_text(1, 99)),
        (5, None),
    ]
    rows += [(6, f"F{passage[::-1]}G{passage[::-1]}")]
    groups = defaultdict(list)
    for row in maximal_repeats(documents(spark, rows)).collect():
        groups[row.repeat_id].append(
            (row.doc_id, row.start, row.length, row.occurrences)
        )
    assert sorted(map(sorted, groups.values())) == [
        [(1, 1, 1000, 3), (2, 2, 1000, 3), (3, 3, 1000, 3)],
        [(6, 1, 1000, 2), (6, 1002, 1000, 2)],
    ]


def test_handles_empty_input_and_rejects_zero_min_bytes(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_substrings(documents(spark, []), min_bytes=0)
