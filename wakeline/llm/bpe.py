"""Byte-level BPE encoding and decoding from a table of merge ranks. Neither requires a shuffle.

Each task pre-tokenizes a few megabytes of text at a time and applies the merges once per distinct piece. Letter and
digit classes follow the Unicode version of the ``regex`` package, so a tokenizer built on an older version may split
differently around newer characters.
"""

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wakeline.functions.batched import batched_function
from wakeline.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    slices_by_bytes,
)
from wakeline.llm.bpe_merging import NO_MERGE, BytePairMerger
from wakeline.llm.rows import pack_rows, text_bytes, unpack_rows

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 2**22


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder, defined by token merge ranks and a pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if (
            any(bytes([byte]) not in self.ranks for byte in range(256))
            or max(self.ranks.values()) >= NO_MERGE
        ):
            raise ValueError(
                f"A vocabulary must hold all 256 bytes, and only ranks below {NO_MERGE}"
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a binary array of texts into lists of token ids."""
        split = regex.compile(self.pattern).findall
        pieces = [
            pa.array(split(text.decode(errors="replace")), pa.binary())
            for text in texts.to_pylist()
        ]
        dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(
                lengths_to_offsets([len(text_pieces) for text_pieces in pieces])
            ),
            ids.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids into bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        data, offsets = flatten_binary_array(
            self._tokens.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        return build_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as a single token if it is in the vocabulary, otherwise by merging its bytes."""
        data, offsets = flatten_binary_array(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        vocab_ids = (
            pc.index_in(pieces, self._known_tokens).fill_null(NO_MERGE).to_numpy()
        )
        in_vocab = (vocab_ids != NO_MERGE) & (lengths > 0)
        tokens = self._merger.merge(data, starts[~in_vocab], lengths[~in_vocab])
        tokens[starts[in_vocab]] = vocab_ids[in_vocab]
        is_token = tokens != NO_MERGE
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token)[offsets],
            pa.array(tokens[is_token], pa.int32()),
        )

    @cached_property
    def _merger(self) -> BytePairMerger:
        return BytePairMerger(self.ranks)

    @cached_property
    def _known_tokens(self) -> pa.Array:
        """Tokens indexed by id, with nulls for unused ids and a trailing null sentinel."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        return self._known_tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. If ``round_trip`` is set, also add ``decoded``, the ids decoded to bytes.

    The ids are an array or, if ``packed``, little-endian uint32 bytes that data loaders can memory-map. Null or empty
    texts have no tokens, special tokens are treated as plain text, and invalid UTF-8 is replaced with U+FFFD. Rank
    ties are broken by merging the leftmost pair first. Every row is encoded, including duplicates.
    """
    fields = {"token_ids": "binary" if packed else "array<int>", "n_tokens": "long"}
    fields |= {"decoded": "binary"} if round_trip else {}

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices_by_bytes(texts, _SLICE_BYTES):
                ids = codec.encode(texts[row_slice])
                columns = [
                    _pack_ids(ids) if packed else ids,
                    ids.value_lengths().cast(pa.int64()),
                ]
                yield pa.StructArray.from_arrays(
                    columns + ([codec.decode(ids)] if round_trip else []), list(fields)
                )

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    encoded = pack_rows(docs, encoded=batched_function(encode, schema)(text_bytes()))
    return unpack_rows(encoded, **{name: col("encoded")[name] for name in fields})


def decode_tokens(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode array or packed ``token_ids`` into a binary ``decoded`` column.

    A null list decodes to empty bytes. A null or unknown id decodes to U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids if pa.types.is_list(ids.type) else _unpack_ids(ids))

    return df.withColumn("decoded", batched_function(decode, "binary")("token_ids"))


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    return build_binary_array(
        ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy().astype(np.int64)
    )


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = flatten_binary_array(packed.fill_null(b"").cast(pa.binary()))
    if (offsets % 4).any():
        raise ValueError("Packed token ids take four bytes each")
    return pa.ListArray.from_arrays(offsets // 4, pa.array(data.view("<i4")))
