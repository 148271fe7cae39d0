"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only DataFrame operations.

A source whose target is 1.4 times its size contributes every document once, plus a sample for the remaining 0.4. Each
document has its own inclusion probability for that sample, and is ranked by random odds divided by its inclusion
odds. The lowest ranks are selected until the sample reaches its target size.

Only sizes and ranks are shuffled. The result is one cut-off rank per source, applied without shuffling the text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    struct,
    try_divide,
    when,
)

from wakeline.llm.rows import ROW, pack_rows, uniform, unpack_rows
from wakeline.llm.spread import with_exclusive_prefix_sum
from wakeline.llm.staging import staging
from wakeline.operators.lookup import Lookup
from wakeline.sources.tables import create_small_dataframe
from wakeline.sources.workspace import cut_lineage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Without a priority column, priority increases with document length and equals 0.5 at this word count.
_TYPICAL_WORD_COUNT = 200


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a data mix. Sizes are measured in words."""

    # Weights by source name (0 if unlisted), or a sequence cycled over the sources in code point order, null last.
    weights: Mapping[str | None, float] | Sequence[float]
    # The size of the mix as a multiple of the corpus.
    volume: float = 1.0
    # Maximum copies per document. A capped source's shortfall is redistributed to the other sources by weight.
    max_copies: int = 2
    # A column with values from 0 to 1. Within a source, a higher value makes a document more likely to be sampled.
    priority: str | None = None
    # The unit in which the sample size is fixed: words (to within half a document) or documents.
    sample_unit: Literal["words", "documents"] = "words"
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "A mix needs weights and a volume that are not negative, and at least one copy"
            )


def plan_mix(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Add each document's ``size``, ``inclusion`` and ``copies``, and its source's ``source_size`` and ``target``.

    ``inclusion`` is the probability of one extra copy beyond the guaranteed ones. A null ``source`` is treated as a
    separate source. Null or blank text has size 0, and a source with no words contributes nothing. A missing priority
    defaults to 0.5. Duplicates on ``doc_id``, ``source`` and ``text`` are all counted and are sampled together. The
    result is deterministic for the same rows and seed, regardless of partitioning.
    """
    plan = _build_mix_plan(docs, recipe)
    return unpack_rows(
        plan,
        **{
            name: col(name)
            for name in ("size", "source_size", "target", "inclusion", "copies")
        }
    )


def mix_sources(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return the mix: each row, unchanged, repeated for the number of ``copies`` assigned by :func:`plan_mix`."""
    return unpack_rows(
        _build_mix_plan(docs, recipe).select(
            ROW, explode(array_repeat(lit(0), col("copies")))
        )
    )


def _build_mix_plan(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    measured = _measure(docs, recipe)
    with staging(docs.sparkSession, "mix") as stage:
        sizes = stage(measured.drop(ROW))
        targets = Lookup.of(_with_target_sizes(sizes, recipe), ["source"])
        cutoffs = _compute_rank_cutoffs(_with_ranks(targets.join_onto(sizes)), recipe)
        quotas = Lookup.of(targets.table.join(cutoffs, "source", "left"), ["source"])
    is_sampled = coalesce(col("rank") <= col("cutoff"), lit(False))
    return _with_ranks(quotas.join_onto(measured)).withColumn(
        "copies", col("certain") + is_sampled.cast("int")
    )


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts the null source last."""
    name = col("source").cast("string")
    return struct(name.isNull().alias("is_null"), coalesce(name, lit("")).alias("name"))


def _measure(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    measured = pack_rows(
        docs,
        source=_source_key(),
        size=regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long"),
        draw=uniform(lit(recipe.seed), "doc_id", "text"),
    )
    if recipe.priority is None:
        return measured.withColumn(
            "priority", col("size") / (col("size") + _TYPICAL_WORD_COUNT)
        )
    priority = nanvl(
        coalesce(col(ROW)[recipe.priority].cast("double"), lit(0.5)), lit(0.5)
    )
    return measured.withColumn(
        "priority", least(greatest(priority, lit(0.0)), lit(1.0))
    )


def _exact_sum(values: Column) -> Column:
    """Sum the values as decimals so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(18, 6)")).cast("double")


def _with_target_sizes(sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        try_divide(_exact_sum(col("size") * col("priority")), F.sum("size")).alias(
            "mean_priority"
        ),
    )
    sources = cut_lineage(_with_weights(sources, recipe.weights))
    max_words = col("source_size").cast("double") * recipe.max_copies
    words_per_weight = _solve_words_per_weight(sources, max_words, recipe.volume)
    return sources.withColumn(
        "target", least(max_words, col("weight") * words_per_weight)
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_small_dataframe(
            sources.sparkSession, list(weights.items()), "source string, weight double"
        )
        return sources.join(
            weights_df.withColumn("source", _source_key()), "source", "left"
        ).fillna({"weight": 0.0})
    weight_cycle = lit([float(weight) for weight in weights])
    numbered = with_exclusive_prefix_sum(sources, "place", lit(1), order=["source"])
    return numbered.withColumn(
        "weight", weight_cycle[col("place") % len(weights)]
    ).drop("place")


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, volume: float
) -> float:
    """Raise the words per unit of weight until uncapped sources cover the shortfall of capped ones (water-filling)."""
    level = 0.0
    while True:
        is_capped = max_words <= col("weight") * level
        remaining_words = F.sum("source_size") * volume - F.sum(
            when(is_capped, max_words).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _with_ranks(df: DataFrame) -> DataFrame:
    """Add the guaranteed copy count (``certain``), the ``inclusion`` probability of one more, and the Pareto ``rank``.

    Priorities adjust the probabilities around the source's sampling fraction. The adjustment keeps them between 0 and
    1, and preserves the expected word count of the sample.
    """
    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    fraction = epochs - floor(epochs)
    adjustment = least(fraction, 1 - fraction) * (
        col("priority") - coalesce("mean_priority", lit(0.0))
    )
    df = df.withColumns(
        {"certain": floor(epochs).cast("int"), "inclusion": fraction + adjustment}
    )
    draw = col("draw")
    inclusion = col("inclusion")
    return df.withColumn(
        "rank", try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)
    )


def _compute_rank_cutoffs(ranked: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return, for each source, the rank of the last document that brings the sample closer to its target size."""
    units = col("size") if recipe.sample_unit == "words" else lit(1)
    ranked = ranked.filter(col("rank").isNotNull()).select(
        "source", "rank", "inclusion", units.alias("units")
    )
    target_sizes = ranked.groupBy("source").agg(
        _exact_sum(col("inclusion") * col("units")).alias("wanted")
    )
    units_by_rank = ranked.groupBy("source", "rank").agg(F.sum("units").alias("units"))
    cumulative = with_exclusive_prefix_sum(
        units_by_rank, "before", col("units"), order=["rank"], within=["source"]
    )
    selected = (
        Lookup.of(target_sizes, ["source"])
        .join_onto(cumulative)
        .filter("before + units / 2 <= wanted")
    )
    return selected.groupBy("source").agg(F.max("rank").alias("cutoff"))
