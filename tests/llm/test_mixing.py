"""Test source mixing against hand-computed targets and Pareto ranks computed in pure Python."""

import math
from collections import Counter

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from wakeline.llm.mixing import MixRecipe, mix_sources, plan_mix
from wakeline.llm.rows import uniform

RECIPE = MixRecipe(weights=(3, 1, 2), volume=1.5)

# Sources in code point order: B, a, c, é, null. Weights: 3, 1, 2, 3, 1. Word counts: 100, 1000, 400, 0, 500.
ROWS = [
    *((i, "w " * 10, None, "B") for i in range(10)),
    *((100 + i, "w\t" * (5 if i % 2 else 15), None, "a") for i in range(100)),
    *[(7, "\x0bw\xa0w " * 100, None, "c")] * 4,
    *((None, text, None, "é") for text in (None, "", " \n")),
    *((None, f"{i} w w w w", None, None) for i in range(100)),
]


@pytest.fixture(scope="module")
def planned(spark):
    return plan_mix(
        with_conflicting_columns(documents(spark, ROWS), "size", "Target"), RECIPE
    )


def test_shortfall_from_capped_sources_is_redistributed_by_weight(planned):
    # Of the 3000-word budget, B is capped at 200, c at 800 and the null source at 1000, leaving 1000 for a.
    targets = {(row.source, row.source_size, row.target) for row in planned.collect()}
    assert targets == {
        ("B", 100, 200),
        ("a", 1000, 1000),
        ("c", 400, 800),
        ("é", 0, 0),
        (None, 500, 1000),
    }


def test_plan_preserves_rows_and_columns_without_python_udfs_or_hash_shuffle(planned):
    rows = planned.collect()
    assert len(rows) == len(ROWS)
    assert {(row.size, row.copies) for row in rows if row.source == "é"} == {(0, 0)}
    assert_conflicting_columns_preserved(rows)
    assert "Target" not in planned.columns
    assert "Python" not in get_physical_plan(
        planned
    ) and "Exchange hashpartitioning" not in get_physical_plan(planned)


@pytest.mark.parametrize("unit", ["words", "documents"])
def test_sample_selects_lowest_pareto_ranks_up_to_target_size(spark, unit):
    docs = documents(
        spark,
        [
            (doc_id, "w " * (1 + doc_id * 7 % 900), None, "only")
            for doc_id in range(600)
        ],
    )
    recipe = MixRecipe(weights={"only": 1}, volume=1.3, sample_unit=unit)
    rows = plan_mix(
        docs.selectExpr("*", "0 AS seed").withColumn(
            "u", uniform("seed", "doc_id", "text")
        ),
        recipe,
    ).collect()
    rows.sort(
        key=lambda row: row.u / (1 - row.u) / (row.inclusion / (1 - row.inclusion))
    )
    sampled = [row for row in rows if row.copies == 2]
    assert sampled == rows[: len(sampled)] and {row.copies for row in rows} == {1, 2}
    assert sum(row.inclusion * row.size for row in rows) == pytest.approx(
        0.3 * rows[0].source_size
    )
    assert (
        0 < min(row.inclusion for row in rows) < max(row.inclusion for row in rows) / 2
    )
    if unit == "words":
        assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) <= 450
    else:
        assert len(sampled) == math.floor(sum(row.inclusion for row in rows) + 0.5)


def test_mix_matches_planned_copies_regardless_of_partitioning(spark):
    rows = [*ROWS, (900, "long " * 300_000, None, "unnamed")]
    docs = documents(spark, rows).selectExpr(
        "*", "IF(doc_id % 3 = 0, double('NaN'), doc_id % 4 - 1) AS quality"
    )
    recipe = MixRecipe(weights={"a": 3, None: 1}, volume=0.004, priority="quality")
    plan = plan_mix(docs, recipe).collect()
    mixed = mix_sources(docs.repartition(5), recipe).collect()
    assert Counter(row[:5] for row in mixed) == Counter(
        row[:5] for row in plan for _ in range(row.copies)
    )
    word_counts = sum(
        (Counter({row.source: len(row.text.split())}) for row in mixed), Counter()
    )
    assert word_counts == {
        "a": pytest.approx(906, abs=7.5),
        None: pytest.approx(302, abs=2.5),
    }
    assert max(row.size for row in plan) == 300_000


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, []), RECIPE).collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": {"a": -1}}, {"weights": [1], "max_copies": 0}],
)
def test_rejects_invalid_recipes(settings):
    with pytest.raises(ValueError):
        MixRecipe(**settings)
