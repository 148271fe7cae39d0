"""Test token alignment against each tokenizer's own encoding of the full text. Edge-case texts are synthetic."""

import hashlib
import json
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows_null_safe,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import get_data_folder
from wakeline.llm import jobs
from wakeline.llm.alignment import align_tokens, count_links
from wakeline.llm.pair_counts import CountLayout, PairCounts
from wakeline.llm.perfect_hash import PerfectHash
from wakeline.llm.tokenizer_pair import TokenizerPair

TOKENIZER_FILES = get_tokenizer_path("byte_bpe_50k.json"), get_tokenizer_path(
    "piece_bpe_32k.model"
)
RESULT_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)

_TEXT_FRAGMENTS = [
    *"ab'sdé1²,.\n\t\r\x00\x1c\x85\xa0\u2003\u2028\u3000\u200b\u088f日本😀ﬁ",
    " ",
    " ",
    " ",
    "  ",
    "'ll",
    " the",
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "a ",
        "a  ",
        " a",
        "\n",
        "a \n b",
        "a\xa0 b",
        "a\u3000  b",
        "it 's it's",
    ),
    *(
        "<|endoftext|> <s></s><unk> <0x41>",
        "the mark ▁ spoils all",
        "same twice",
        "same twice",
    ),
    *(generate_text(1, 20_000), "x" * 30_000, "a" + " " * 30_000 + "b"),
    *(
        "".join(random.Random(seed).choices(_TEXT_FRAGMENTS, k=40))
        for seed in range(300)
    ),
]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.from_files(*TOKENIZER_FILES)


def brute_force_alignment(rows):
    """Return the expected alignment results for ``(doc_id, text)`` rows and the count of each token id pair."""
    tokenizer_a = Tokenizer.from_file(str(TOKENIZER_FILES[0]))
    tokenizer_b = SentencePieceProcessor(model_file=str(TOKENIZER_FILES[1]))
    tokenizer_a.encode_special_tokens = True

    def get_piece_bytes(token_id):
        text = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(text[3:5], 16)])
            if tokenizer_b.is_byte(token_id)
            else text.replace("▁", " ").encode()
        )

    def align(text):
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return [], [], [], []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        a_ids = encoded.ids
        a_sizes = list(map(len, encoded.tokens))
        b_sizes = [len(get_piece_bytes(b_id)) for b_id in b_ids]
        a_byte_to_token, b_byte_to_token = (
            [index for index, size in enumerate(sizes) for _ in range(size)]
            for sizes in (a_sizes, b_sizes)
        )
        groups = [
            "|".join(
                ",".join(
                    map(str, ids[byte_to_token[start] : byte_to_token[end - 1] + 1])
                )
                for ids, byte_to_token in (
                    (a_ids, a_byte_to_token),
                    (b_ids, b_byte_to_token),
                )
            )
            for start, end in pairwise(
                [0, *sorted({*accumulate(a_sizes)} & {*accumulate(b_sizes)})]
            )
        ]
        return (
            a_ids,
            b_ids,
            groups,
            [
                (a_ids[i], b_ids[j])
                for i, j in set(zip(a_byte_to_token, b_byte_to_token))
            ],
        )

    alignments = [align(text) for _, text in rows]
    counts = Counter(link for *_, links in alignments for link in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)

    def compute_link_totals(links):
        return sum(counts[link] == max_counts[link[0]] for link in links), sum(
            counts[link] for link in links
        )

    results = [
        (
            row[0],
            *map(len, alignment),
            *compute_link_totals(alignment[3]),
            ";".join(alignment[2]),
        )
        for row, alignment in zip(rows, alignments)
    ]
    return results, counts


@pytest.mark.parametrize(
    "layout",
    [CountLayout(), CountLayout(2000, 300, 2, 6000)],
    ids=["whole", "in_portions"],
)
def test_alignment_and_counts_match_brute_force(spark, pair, layout):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (7, "\n")]
    docs = documents(spark, rows).repartition(5)
    expected, expected_counts = brute_force_alignment(rows)
    counts = count_links(docs, pair, layout)
    assert (len(counts.portions()) > 1) == (layout != CountLayout())
    assert {
        (a_id, b_id): count for a_id, b_id, count in counts.as_rows().collect()
    } == expected_counts
    assert sort_rows_null_safe(
        align_tokens(docs, pair, counts).select(*RESULT_COLUMNS).collect()
    ) == sort_rows_null_safe(expected)


def test_saved_counts_support_incremental_updates_and_vocabulary_mapping(
    spark, pair, tmp_path
):
    rows = list(enumerate([*EDGE_CASE_TEXTS[:16], *EDGE_CASE_TEXTS[-40:]]))
    path = str(tmp_path)
    docs, (expected, expected_counts) = documents(spark, rows), brute_force_alignment(
        rows
    )
    count_links(docs.filter("false"), pair).save(path)
    assert PairCounts.from_saved(spark, path).best_partners().collect() == []
    for batch in (0, 1):
        saved = PairCounts.from_saved(spark, path, CountLayout(pairs_per_shard=50))
        saved.plus(count_links(docs.filter(f"doc_id % 2 = {batch}"), pair)).save(path)
    counts = PairCounts.from_saved(spark, path)
    assert counts.shard_count > 1
    assert sort_rows_null_safe(
        align_tokens(docs, pair, counts).select(*RESULT_COLUMNS).collect()
    ) == sort_rows_null_safe(expected)

    def find_best_match(a_id):
        b_counts = {
            b_id: count
            for (source_id, b_id), count in expected_counts.items()
            if source_id == a_id
        }
        b_id = max(sorted(b_counts), key=b_counts.get)
        return a_id, b_id, b_counts[b_id], b_counts[b_id] / sum(b_counts.values())

    assert sorted(counts.best_partners().collect()) == sorted(
        {find_best_match(a_id) for a_id, _ in expected_counts}
    )


def test_job_matches_brute_force_on_sample_corpus(spark):
    folder = get_data_folder("sf0.001")
    expected, _ = brute_force_alignment(
        jobs.read_documents(spark, folder).select("doc_id", "text").collect()
    )
    expected_hashed = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in expected
    ]
    assert sort_rows_null_safe(
        jobs.align_tokenizers(spark, folder).collect()
    ) == sort_rows_null_safe(expected_hashed)


def test_corpus_without_tokens_returns_zero_counts_and_empty_digests(spark, tmp_path):
    documents(spark, [(1, None), (2, ""), (3, "▁")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(jobs.align_tokenizers(spark, str(tmp_path)).collect()) == [
        (doc_id, *[0] * 6, "") for doc_id in (1, 2, 3)
    ]


def test_unseen_links_count_as_zero_and_extra_columns_are_preserved(spark, pair):
    empty_counts = count_links(documents(spark, []), pair)
    assert (
        align_tokens(documents(spark, []), pair, empty_counts)
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )
    docs = with_conflicting_columns(
        documents(spark, [(1, "cat"), (2, "dog")]), "n_best", "groups", "pair"
    )
    assert {
        (row.n_best, row.count_sum)
        for row in align_tokens(docs, pair, empty_counts).collect()
    } == {(0, 0)}
    rows = sorted(
        align_tokens(docs, pair, count_links(docs.filter("doc_id = 1"), pair)).collect()
    )
    assert [(row.text, row.n_links, row.n_best, row.count_sum) for row in rows] == [
        ("cat", 1, 1, 1),
        ("dog", 1, 0, 0),
    ]
    assert_conflicting_columns_preserved(rows)


def test_invalid_utf8_yields_no_tokens_without_affecting_other_rows(spark, pair):
    docs = spark.range(0, 3, 1, 1).selectExpr(
        "string(unhex(IF(id = 1, '6120ff2062', '612062'))) AS text"
    )
    assert [
        row.n_links
        for row in align_tokens(docs, pair, count_links(docs, pair)).collect()
    ] == [2, 0, 2]


def test_rank_based_encoder_matches_byte_level_tokenizer_across_vocabulary(pair):
    words = [token.decode() for token in pair.a_bytes.to_pylist() if token.isascii()]
    words += [f" a{chr(code)}{chr(code)} {chr(code)}1's" for code in range(0x250)]
    assert list(map(pair.ranked.encode_ordinary, words)) == [
        encoding.ids for encoding in pair.a.encode_batch_fast(words)
    ]


def test_rejects_tokenizer_with_normalizer(tmp_path):
    lowercase_config = json.loads(TOKENIZER_FILES[0].read_text(encoding="utf-8")) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lowering.json").write_text(json.dumps(lowercase_config))
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.from_files(tmp_path / "lowering.json", TOKENIZER_FILES[1])


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(0, 3000))
def test_perfect_hash_is_minimal_and_detects_unknown_keys(
    random_keys, num_sequential_keys
):
    keys = np.array([*random_keys, *range(num_sequential_keys)], np.int64)
    perfect_hash = PerfectHash.of(keys)
    unknown_keys = np.setdiff1d(np.arange(-50, 4000), keys)
    assert sorted(perfect_hash.slots(np.unique(keys))) == list(range(len(set(keys))))
    assert (perfect_hash.slots(unknown_keys) == -1).all()
