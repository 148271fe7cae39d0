"""Find and remove long repeated substrings in a corpus, using a partitioned suffix array.

Identical windows share an anchor (see :mod:`wakeline.llm.anchors`), so suffixes are partitioned by anchor. Each
partition builds an enhanced suffix array of its distinct passages, whose interval tree yields the maximal repeats and
all their occurrences. Hashes only determine partitioning; equality is checked on the bytes.

An anchor inside boilerplate can become a hot key with an unbounded number of distinct passages. These are treated as a
separate corpus and searched recursively with finer anchors. The finest anchor is a whole window, which only identical
passages share.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    lower,
    min_by,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from wakeline.llm.anchors import Anchoring, find_shared_passages
from wakeline.llm.arrays import enumerate_runs, flatten_binary_array
from wakeline.llm.rows import (
    ROW,
    digest,
    document_key,
    pack_rows,
    text_bytes,
    unpack_rows,
)
from wakeline.llm.spread import salted_join, with_group_aggregates
from wakeline.llm.staging import Stage, persist_result, staging
from wakeline.llm.suffix_array import EnhancedSuffixArray
from wakeline.operators.lookup import Lookup

MIN_REPEAT_BYTES = 200

# Target number of distinct passages per suffix array. An anchor with more is split using finer anchors.
PASSAGES_PER_ARRAY = 256


def maximal_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    passages_per_array: int = PASSAGES_PER_ARRAY,
) -> DataFrame:
    """Return one row per repeat occurrence: ``repeat_id``, ``length``, ``occurrences``, ``doc_id`` and ``start``.

    Offsets are zero-based and in UTF-8 bytes. Repeats never span documents, and their occurrences may overlap. A repeat
    is reported as overlapping fragments if it is periodic or includes a span shared with additional documents. Null and
    short texts contain no repeats, and duplicate rows count as separate occurrences.
    """
    with staging(docs.sparkSession, "repeats") as stage:
        matches = stage(
            _search_documents(docs, min_bytes, passages_per_array, stage, nested=True)
        )
        return persist_result(_merge_repeat_fragments(matches, stage), "repeat-groups")


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    passages_per_array: int = PASSAGES_PER_ARRAY,
) -> DataFrame:
    """Remove from each ``text`` every substring of at least ``min_bytes`` that also occurs elsewhere in the corpus.

    Adds ``removed``, the maximal removed spans as ``start`` and ``end`` offsets into the input's UTF-8 bytes, and
    ``kept_bytes``, the remaining bytes. The new ``text`` also drops partial characters left at span boundaries.

    All occurrences are removed, so two identical texts of at least ``min_bytes`` both become empty. A null text stays
    null, with empty ``removed`` and ``kept_bytes``. Texts shorter than ``min_bytes`` are unchanged.
    """
    with staging(docs.sparkSession, "repeats") as stage:
        matches = _search_documents(
            docs, min_bytes, passages_per_array, stage, nested=False
        )
        merged = _merge_overlaps(
            matches.select("key", "start", "length").distinct(), ["key"]
        )
        spans = merged.groupBy("key").agg(
            sort_array(collect_list(struct("start", "end"))).alias("removed")
        )
        spans = persist_result(spans, "repeated-spans")
    with_spans = pack_rows(docs, key=document_key()).join(spans, "key", "left")
    with_spans = with_spans.select(
        ROW,
        col(ROW)["text"].alias("text"),
        coalesce("removed", array()).alias("removed"),
    )
    with_spans = with_spans.withColumn("bytes", text_bytes())
    text = when(col("text").isNotNull(), _strip_removed_spans(whole_characters=True))
    return unpack_rows(
        with_spans,
        text=text,
        removed=col("removed"),
        kept_bytes=_strip_removed_spans().cast("binary"),
    )


def _search_documents(
    docs: DataFrame, min_bytes: int, passages_per_array: int, stage: Stage, nested: bool
) -> DataFrame:
    if min_bytes < 1 or passages_per_array < 1:
        raise ValueError(
            "A repeat needs at least one byte, and a suffix array at least one passage"
        )
    texts = docs.select(
        document_key().alias("key"),
        text_bytes().alias("bytes"),
        lit(1).cast("long").alias("copies"),
    )
    return _search(
        texts.filter(F.length("bytes") >= min_bytes),
        Anchoring.coarsest(min_bytes),
        passages_per_array,
        stage,
        nested,
    )


def _search(
    texts: DataFrame,
    anchoring: Anchoring,
    passages_per_array: int,
    stage: Stage,
    nested: bool,
) -> DataFrame:
    """Return repeat occurrences as ``key``, ``repeat``, ``start`` and ``length``.

    Unless ``nested`` is true, overlapping occurrences in a passage are merged before being joined to all its copies.
    """
    passages = stage(
        find_shared_passages(texts, anchoring, stage).withColumn(
            "passage", digest(col("bytes"))
        )
    )
    passage_counts = (
        passages.select("anchor", "passage").distinct().groupBy("anchor").count()
    )
    hot_anchors = Lookup.of(
        passage_counts.filter(
            (col("count") > passages_per_array) & lit(anchoring.grams > 1)
        ),
        ["anchor"],
    )

    def get_distinct_passages(how: str) -> DataFrame:
        filtered = hot_anchors.join_onto(passages, how)
        return filtered.groupBy("anchor", "passage", "bytes").agg(
            F.sum("copies").alias("copies")
        )

    array_count = math.ceil(passages.count() / passages_per_array) + 1
    buckets = get_distinct_passages("left_anti").groupBy(
        pmod(xxhash64("anchor"), lit(array_count))
    )
    schema = "passage binary, repeat binary, start long, length long"
    matches = buckets.applyInArrow(
        lambda bucket: _scan_passages(bucket, anchoring.window_bytes, nested), schema
    )
    if hot_anchors.size:
        hot_passages = stage(
            get_distinct_passages("left_semi").select(
                col("passage").alias("key"), "bytes", "copies"
            )
        )
        hot_matches = _search(
            hot_passages, anchoring.finer(), passages_per_array, stage, nested
        )
        matches = matches.unionByName(hot_matches.withColumnRenamed("key", "passage"))
    if not nested:
        merged = _merge_overlaps(matches, ["passage"])
        matches = merged.select(
            "passage", lit(b"").alias("repeat"), "start", expr("end - start AS length")
        )
    occurrence = struct(col("start").alias("offset"), "length", "repeat")
    by_passage = stage(
        matches.groupBy("passage").agg(collect_list(occurrence).alias("occurrences"))
    )
    joined = salted_join(
        passages.select("key", "start", "passage"),
        by_passage,
        "passage",
        spread_by="key",
    )
    exploded = joined.select("key", "start", inline("occurrences"))
    return exploded.select(
        "key", "repeat", (col("start") + col("offset")).alias("start"), "length"
    )


def _scan_passages(passages: pa.Table, min_bytes: int, nested: bool) -> pa.Table:
    """Find the occurrences of maximal repeats in distinct passages. Each repeat is identified by a hash of its bytes."""
    content, offsets = flatten_binary_array(passages["bytes"].combine_chunks())
    index = EnhancedSuffixArray.of(
        content, offsets, passages["copies"].to_numpy() > 1, min_bytes
    )
    lengths, start_ranks, end_ranks = (
        np.array(list(index.maximal_repeats(min_bytes)), np.int64).reshape(-1, 3).T
    )
    positions = offsets[index.passage] + index.start
    digests = [
        xxhash.xxh3_128_digest(content[pos : pos + length])
        for pos, length in zip(positions[start_ranks], lengths)
    ]
    repeat, rank_offset = enumerate_runs(end_ranks - start_ranks)
    rank = start_ranks[repeat] + rank_offset
    if nested:
        # Suffixes of a duplicated passage are indexed twice. Keep one, since the later join accounts for the copies.
        selected = (rank_offset == 0) | (positions[rank] != positions[rank - 1])
    else:
        order = np.lexsort((-lengths[repeat], positions[rank]))
        max_end = np.maximum.accumulate((positions[rank] + lengths[repeat])[order])
        selected = order[np.diff(max_end, prepend=0) > 0]
    repeat, rank = repeat[selected], rank[selected]
    return pa.table(
        {
            "passage": passages["passage"].take(index.passage[rank]),
            "repeat": pa.array(digests, pa.binary()).take(repeat),
            "start": index.start[rank],
            "length": lengths[repeat],
        }
    )


def _merge_overlaps(
    spans: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge overlapping or adjacent spans into ``start`` and ``end``. Each ``keys`` group must lie within one document."""
    end = col("start") + col("length")
    window = Window.partitionBy(*keys).orderBy("start", "length")
    has_gap = col("start") > F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = spans.withColumn("is_apart", has_gap).withColumn(
        "chain", count_if("is_apart").over(window)
    )
    return islands.groupBy(*keys, "chain").agg(
        F.min("start").alias("start"), F.max(end).alias("end"), *extra_aggs
    )


def _merge_repeat_fragments(matches: DataFrame, stage: Stage) -> DataFrame:
    """Reassemble long repeats by merging per-anchor fragments whose occurrences have the same relative positions."""
    with_first = with_group_aggregates(
        matches, "repeat", spread_by="key", first=(F.min, struct("key", "start"))
    )
    position_hash = xxhash64("key", col("start") - col("first.start")).cast(
        "decimal(20)"
    )
    fragments = with_first.groupBy("repeat", "length", "first").agg(
        F.sum(position_hash).alias("pattern"), count("*").alias("occurrences")
    )
    first_fragment = min_by("repeat", "start").alias("repeat")
    merged = _merge_overlaps(
        fragments.select("*", "first.*"),
        ["key", "pattern", "occurrences"],
        first_fragment,
    )
    merged = stage(
        merged.select(
            "repeat", (col("end") - col("start")).alias("length"), "occurrences"
        )
    )
    joined = salted_join(matches.drop("length"), merged, "repeat", spread_by="key")
    return joined.select(
        lower(F.hex("repeat")).alias("repeat_id"),
        "length",
        "occurrences",
        "key.doc_id",
        "start",
    )


def _strip_removed_spans(whole_characters: bool = False) -> Column:
    """Concatenate the ``bytes`` outside the ``removed`` spans into a string."""

    def align_to_character(offset: Column, step: int) -> Column:
        def is_continuation(shift: int) -> Column:
            return substring("bytes", offset + shift * step + 1, lit(1)).between(
                b"\x80", b"\xbf"
            )

        shift = (
            when(~is_continuation(0), 0)
            .when(~is_continuation(1), 1)
            .when(~is_continuation(2), 2)
        )
        return offset + shift.otherwise(3) * step if whole_characters else offset

    def extract_segment(start: Column, end: Column) -> Column:
        start = align_to_character(start, 1)
        end = align_to_character(end, -1)
        return substring("bytes", start + 1, end - start).cast("string")

    starts = array_prepend(col("removed.end").cast("array<int>"), 0)
    ends = array_append(col("removed.start").cast("array<int>"), F.length("bytes"))
    return array_join(zip_with(starts, ends, extract_segment), "")
