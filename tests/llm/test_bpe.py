"""Test byte-level BPE against tiktoken and check that round trips are lossless."""

import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from wakeline.llm.bpe import SPLIT_PATTERN, BytePairCodec, decode_tokens, encode_texts
from wakeline.sources.tables import create_small_dataframe

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_rank_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def build_tiktoken_encoding(codec):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library(codec):
    return build_tiktoken_encoding(codec)


def assert_encoding_matches_reference(reference, codec, texts):
    text_bytes = pa.array([text.encode() for text in texts], pa.binary())
    ids = codec.encode(text_bytes)
    assert [
        text
        for text, actual_ids in zip(texts, ids.to_pylist())
        if actual_ids != reference.encode_ordinary(text)
    ] == []
    assert codec.decode(ids) == text_bytes


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text() | st.text(" \n\t\x1c\x85\xa0'stlhe01!é中🙂"), min_size=1))
def test_token_ids_match_tiktoken_for_arbitrary_text(codec, library, texts):
    assert_encoding_matches_reference(library, codec, texts)


def test_pretokenization_matches_tiktoken_for_every_character(codec, library):
    # Skip code points unknown to Python: whether they are letters depends on each library's Unicode version.
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs")
    ]
    assert_encoding_matches_reference(
        library, codec, [f"{character}'s \n\n{character}" for character in characters]
    )


def test_long_pieces_and_tied_pairs_merge_left_to_right(codec, library):
    lengths = (1, 2, 3, 7, 8, 9, 255, 256, 257, 5001)
    pieces = [
        (unit * length)[:length]
        for length in lengths
        for unit in ("a", "-", " ", generate_text(0, 999).replace(" ", ""))
    ]
    assert_encoding_matches_reference(library, codec, pieces)


def test_vocabulary_piece_is_single_token_even_if_unreachable_by_merges():
    custom_codec = BytePairCodec(BYTE_RANKS | {b"bc": 256, b"abc": 257, b"wxyz": 300})
    assert_encoding_matches_reference(
        build_tiktoken_encoding(custom_codec),
        custom_codec,
        ["wxyz", "wxyzabc", "abcabc"],
    )
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_preserves_every_row(spark, codec, library, packed):
    rows = [
        (1, None),
        (2, ""),
        *[(None, "<|endoftext|> it's 中\0")] * 2,
        (3, generate_text(0, 200_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids", "encoded")
    encoded = encode_texts(docs, codec, packed, round_trip=True).withColumnRenamed(
        "decoded", "at_once"
    )
    result = decode_tokens(encoded, codec).collect()
    assert len(result) == len(rows)
    for row in result:
        ids = library.encode_ordinary(row.text or "")
        assert row.token_ids == (
            b"".join(token.to_bytes(4, "little") for token in ids) if packed else ids
        )
        assert (row.n_tokens, row.decoded, row.at_once) == (
            len(ids),
            *[(row.text or "").encode()] * 2,
        )
    assert_conflicting_columns_preserved(result)
    assert encode_texts(documents(spark, []), codec, packed).collect() == []


def test_decode_handles_null_and_unknown_ids(spark, codec):
    tokens_df = create_small_dataframe(
        spark, [(None,), ([64, None, -1, 10**6],)], "token_ids array<int>"
    )
    assert sorted(row.decoded for row in decode_tokens(tokens_df, codec).collect()) == [
        b"",
        ("a" + "�" * 3).encode(),
    ]
