"""Align the output of two tokenizers by byte offset, and count token id co-occurrences across a corpus.

Cross-tokenizer distillation needs both *groups*, the shortest sequences of A and B tokens that cover the same bytes,
and *links*, the pairs of overlapping A and B tokens. The first pass computes the document frequency of each linked id
pair. The second pass recomputes the alignment, which is cheaper than storing or shuffling the tokens, and does a
map-side lookup of the counts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wakeline.llm.arrays import (
    build_binary_array,
    byte_lengths,
    flatten_binary_array,
    lengths_to_offsets,
    slices_by_bytes,
)
from wakeline.llm.pair_counts import (
    ID_BITS,
    CountLayout,
    PairCounts,
    lookup_pair_counts,
)
from wakeline.llm.rows import ROW, pack_rows, text_bytes, unpack_rows
from wakeline.llm.staging import persist_result
from wakeline.llm.tokenizer_pair import TokenizerPair, pretokenize

_RESULT_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
_SLICE_BYTES = 2**22

# Separators written between ids, after a group's last A token, and after its last B token.
_SEPARATORS = (",", "|", ";")


def count_links(
    docs: DataFrame, tokenizers: TokenizerPair, layout: CountLayout = CountLayout()
) -> PairCounts:
    """Count the rows in which each (A id, B id) pair is linked. Duplicate rows are counted separately."""
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tuple(tokenizers))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_pair = TokenizerPair(*tokenizers_bc.value)
        for batch in batches:
            counts = [
                _Alignment.of(chunk["text"], tokenizer_pair).texts_per_pair()
                for chunk in _slice_batch(batch)
            ]
            totals = (
                pa.concat_tables(counts)
                .group_by("pair", use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from totals.rename_columns({"count_sum": "count"}).to_batches()

    return PairCounts.of(
        docs.select(text_bytes().alias("text")).mapInArrow(
            count_batches, "pair long, count long"
        ),
        layout,
    )


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    counts: PairCounts,
    keep_text: bool = True,
) -> DataFrame:
    """Add the columns ``groups`` (e.g. ``a1,a2|b1;a3|b2,b3``), ``n_a``, ``n_b``, ``n_groups`` and ``n_links``.

    Also add ``count_sum``, the sum of ``counts`` over a text's links, and ``n_best``, the number of links that have the
    highest count for their A id, including ties. Links missing from ``counts`` contribute to neither.

    Both tokenizers encode the whole text with a leading space and treat special tokens as plain text. A text that is
    null or empty, or that either tokenizer cannot encode losslessly, has no tokens and gets zeros and empty ``groups``.
    Duplicate rows are all aligned. If the counts exceed one broadcast, each additional broadcast costs an extra pass.
    """
    sc = docs.sparkSession.sparkContext
    tokenizers_bc = sc.broadcast(tuple(tokenizers))
    zero = lit(0).cast("long")
    packed = pack_rows(docs, text=text_bytes(), n_best=zero, count_sum=zero)
    packed = (
        packed if keep_text else packed.withColumn(ROW, col(ROW).dropFields("text"))
    )
    *earlier_groups, last_group = counts.portions()
    for shard_group in earlier_groups:
        counts_bc = sc.broadcast(counts.load(shard_group))
        partial = _align_with_partial_counts(
            packed, [ROW, "text"], tokenizers_bc, counts_bc, counts.shard_count
        )
        packed = persist_result(partial.select(packed.columns), "aligned")
        counts_bc.destroy()
    aligned = _align_with_partial_counts(
        packed,
        [ROW],
        tokenizers_bc,
        sc.broadcast(counts.load(last_group)),
        counts.shard_count,
    )
    return unpack_rows(
        aligned, **{name: col(name) for name in aligned.columns if name != ROW}
    )


def _align_with_partial_counts(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    tokenizers_bc: Broadcast,
    counts_bc: Broadcast,
    num_shards: int,
) -> DataFrame:
    """Align each text and update ``n_best`` and ``count_sum`` from the broadcast subset of the counts."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_pair = TokenizerPair(*tokenizers_bc.value)
        for batch in (
            chunk for input_batch in batches for chunk in _slice_batch(input_batch)
        ):
            aligned = _Alignment.of(batch["text"], tokenizer_pair)
            counts, is_best = lookup_pair_counts(
                aligned.pairs, counts_bc.value, num_shards
            )
            n_a, n_b, n_links = (
                aligned.per_text(np.diff(x.offsets))
                for x in (aligned.a, aligned.b, aligned.links)
            )
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols}
                | {
                    "n_a": n_a,
                    "n_b": n_b,
                    "n_groups": n_a + n_b - n_links,
                    "n_links": n_links,
                }
                | {"n_best": batch["n_best"].to_numpy() + aligned.over_links(is_best)}
                | {
                    "count_sum": batch["count_sum"].to_numpy()
                    + aligned.over_links(counts),
                    "groups": aligned.groups(),
                }
            )

    return df.mapInArrow(
        align_batches,
        StructType(
            [*df.select(*passthrough_cols).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
        ),
    )


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice] for row_slice in slices_by_bytes(batch["text"], _SLICE_BYTES)
    )


class _Tokens(NamedTuple):
    """Token ``ids`` of concatenated words, with each token's end byte offset and each word's first token index."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, token_bytes: pa.Array, word_offsets: np.ndarray
    ) -> "_Tokens":
        ends = np.cumsum(byte_lengths(token_bytes)[ids])
        return cls(
            ids.astype(np.int64), ends, np.searchsorted(ends, word_offsets, "right")
        )


@dataclass(frozen=True)
class _Alignment:
    """Texts as dictionary-encoded ``words``, with each distinct word's A and B tokens and ``links`` into ``pairs``."""

    words: pa.ListArray
    a: _Tokens
    b: _Tokens
    links: pa.ListArray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, tokenizers: TokenizerPair) -> "_Alignment":
        text_idx, raw_words = pretokenize(texts)
        encoded = raw_words.dictionary_encode()
        is_lossless, a_ids, b_ids = tokenizers.encode(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        word_offsets = lengths_to_offsets(byte_lengths(encoded.dictionary)[is_lossless])
        is_valid = ~np.isin(text_idx, text_idx[~is_lossless[word_ids]])
        words = _build_list_array(
            np.bincount(text_idx[is_valid], minlength=len(texts)),
            np.cumsum(is_lossless)[word_ids[is_valid]] - 1,
        )
        a = _Tokens.of(a_ids, tokenizers.a_bytes, word_offsets)
        b = _Tokens.of(b_ids, tokenizers.b_bytes, word_offsets)

        # Each byte range between consecutive token boundaries, from either tokenizer, corresponds to one link.
        ends = _sorted_unique(np.concatenate([a.ends, b.ends]))
        pair_keys = (
            a.ids[np.searchsorted(a.ends, ends)] << ID_BITS
            | b.ids[np.searchsorted(b.ends, ends)]
        )
        pairs = pa.array(pair_keys).dictionary_encode()
        links = pa.ListArray.from_arrays(
            np.searchsorted(ends, word_offsets, "right"), pairs.indices
        )
        return cls(words, a, b, links, pairs.dictionary.to_numpy())

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one entry per distinct word, over the words of each text."""
        return _sum_by_index_lists(self.words, word_values)

    def over_links(self, pair_values: np.ndarray) -> np.ndarray:
        """Sum ``pair_values``, which has one entry per element of ``pairs``, over the links of each text."""
        return self.per_text(_sum_by_index_lists(self.links, pair_values))

    def texts_per_pair(self) -> pa.Table:
        """Return each linked ``pair`` with its document frequency as ``count``."""
        text_word_keys = _sorted_unique(
            self.words.value_parent_indices().to_numpy() << 32
            | self.words.values.to_numpy()
        )
        links = self.links.take(text_word_keys & 0xFFFFFFFF)
        text_pair_keys = _sorted_unique(
            np.repeat(text_word_keys >> 32 << 32, links.value_lengths())
            | links.values.to_numpy()
        )
        counts = np.bincount(text_pair_keys & 0xFFFFFFFF, minlength=len(self.pairs))
        return pa.table({"pair": self.pairs[counts > 0], "count": counts[counts > 0]})

    def groups(self) -> pa.Array:
        """Serialize each text's alignment groups to a string."""
        group_ends = self.a.ends[np.isin(self.a.ends, self.b.ends, kind="table")]
        ids = np.concatenate([self.a.ids, self.b.ids])
        ends = np.concatenate([self.a.ends, self.b.ends])
        side = np.repeat([1, 2], [len(self.a.ids), len(self.b.ids)])
        group_idx = np.searchsorted(group_ends, ends)
        order = np.argsort(group_idx, kind="stable")
        separators = pa.array(_SEPARATORS).take(
            (side * (ends == group_ends[group_idx]))[order]
        )
        data, offsets = flatten_binary_array(
            pc.binary_join_element_wise(
                pa.array(ids[order]).cast("string"), separators, ""
            )
        )
        word_groups = build_binary_array(data, offsets[self.a.offsets + self.b.offsets])
        data, offsets = flatten_binary_array(word_groups.take(self.words.values))
        return pc.binary_slice(
            build_binary_array(data, offsets[self.words.offsets.to_numpy()]), 0, -1
        ).view(pa.string())


def _build_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def _sum_by_index_lists(index_lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """Sum the ``values`` selected by each list of indices."""
    return np.diff(
        lengths_to_offsets(values[index_lists.values.to_numpy()])[
            index_lists.offsets.to_numpy()
        ]
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative values. Sorting is several times faster here than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]
