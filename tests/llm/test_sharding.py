"""Test shard assignment against a greedy scheduler that assigns one group at a time."""

from collections import Counter

import pandas as pd
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows_null_safe,
    with_conflicting_columns,
)
from wakeline.llm.sharding import ShardLoads, assign_shards, write_shards

ROWS = [(doc_id, f"{doc_id % 90:0{2 + doc_id % 90 % 7}}") for doc_id in range(200)]
ROWS += [(None, "a")] * 100 + [(1, None), (2, None), (3, ""), (4, "long" * 100_000)]


def assign_shards_sequentially(sizes, shard_count):
    loads = [0] * shard_count
    for size in sizes:
        shard = loads.index(min(loads))
        loads[shard] += size
        yield size, shard


def shard_by_text(docs, shard_count):
    return assign_shards(docs, shard_count, col("text"), length("text"), col("doc_id"))


@given(
    st.dictionaries(st.integers(0, 300), st.integers(1, 60), max_size=8),
    st.integers(1, 7),
)
def test_batch_assignment_of_equal_size_groups_matches_sequential_assignment(
    histogram, shard_count
):
    loads = ShardLoads(shard_count)
    sizes_desc = sorted(histogram, reverse=True)
    assignments = {
        (size, shard): n
        for size in sizes_desc
        for shard, n in loads.deal(size, histogram[size]).items()
    }
    assert assignments == Counter(
        assign_shards_sequentially(
            sorted(Counter(histogram).elements(), reverse=True), shard_count
        )
    )


def test_assigns_groups_largest_first_to_least_loaded_shard(spark):
    docs = with_conflicting_columns(documents(spark, ROWS), "shard", "size", "order")
    rows = shard_by_text(docs, 5).collect()
    sizes = {
        text: len(text or "") * copies
        for text, copies in Counter(text for _, text in ROWS).items()
    }
    assignments = Counter(
        (sizes[text], shard) for text, shard in {(row.text, row.shard) for row in rows}
    )
    assert assignments == Counter(
        assign_shards_sequentially(sorted(sizes.values(), reverse=True), 5)
    )
    assert sort_rows_null_safe([row[:2] for row in rows]) == sort_rows_null_safe(ROWS)
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )
    assert_conflicting_columns_preserved(rows)
    assert sort_rows_null_safe(
        shard_by_text(docs.repartition(3), 5).collect()
    ) == sort_rows_null_safe(rows)


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    write_shards(shard_by_text(documents(spark, ROWS), 3), f"{tmp_path}/shards")
    shards = [pd.read_parquet(tmp_path / f"shards/shard={shard}") for shard in range(3)]
    assert all(list(shard["slot"]) == list(range(len(shard))) for shard in shards)
    assert Counter(pd.concat(shards)["text"]) == Counter(text for _, text in ROWS)


def test_empty_input_returns_no_shard_assignments(spark):
    assert shard_by_text(documents(spark, []), 4).collect() == []
