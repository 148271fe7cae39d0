"""Fit the next regression tree for every class and fold together, with one aggregation per tree level.

Each tree has a builder (``_Seat``) that fits one class's Newton steps on its model's tracks and a sample of features.
Spark aggregates the gradient statistics into a *histogram* per node, with one cell per sampled feature and bin, which
is scanned for the best split. Only the smaller sibling is aggregated; the other is derived by histogram subtraction.

Histogram size is bounded by the settings, regardless of data size. The sums are integers, so the trees are identical
under any partitioning, and on both the ``groupBy`` path for small inputs and the block path for large ones.
"""

import json
import math
import random
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, get, inline, lit

from wakeline.functions.gear import CLASSES
from wakeline.models.recipe import BoostingSettings
from wakeline.models.track_blocks import Blocks, cached_blocks
from wakeline.models.trees import LEAF, MIN_HESSIAN, TREE_TYPE, Tree, with_leaf

# A variance reduction below this threshold could be rounding error.
_GAIN_TOLERANCE = 1e-7

# Weights and leaf values are multiples of this, so that their sums are exact in any order.
_FIXED_POINT_UNIT = 2.0**-32

# A level with more histogram cells than this is split across several aggregations.
_CELLS_AT_ONCE = 2**22

# Packing is amortised over many rounds, so the threshold is low. Models with fewer tracks train without Python workers.
_FEWEST_TRACKS_IN_BLOCKS = 200

# Per-cell statistics: track count, sum of Hessians, and sum of residuals (negative gradients).
_HISTOGRAM_FIELDS = ("tracks", "weight", "pull")

_TREE_SPECS_TYPE = f"""array<array<struct<
    code: int, drawn: array<int>, salt: string, share: double, inside: double, outside: double,
    tree: {TREE_TYPE}, first_cells: array<int>>>>"""


def sample_features(
    settings: BoostingSettings, feature_count: int, fold: int, code: int, round_no: int
) -> list[int]:
    """Deterministically sample the feature indices a tree may split on: ``feature_share`` of them, rounded up."""
    rng = random.Random(f"{settings.seed} {fold} {code} {round_no}")
    shuffled = sorted(range(feature_count), key=lambda _: rng.random())
    return sorted(
        shuffled[: math.ceil(round(settings.feature_share * feature_count, 9))]
    )


@dataclass(frozen=True)
class BoostingRound:
    """One boosting round of one fold's model. ``class_sizes`` is the number of training tracks per class."""

    settings: BoostingSettings
    feature_count: int
    class_sizes: Sequence[int]
    fold: int
    round_no: int

    @property
    def needs_blocks(self) -> bool:
        """Whether there are enough training tracks to justify packing them with :meth:`packed`."""
        return sum(self.class_sizes) >= _FEWEST_TRACKS_IN_BLOCKS

    def packed(self, tracks: DataFrame) -> AbstractContextManager[Blocks]:
        """Pack the tracks of all models into cached blocks for this and later rounds."""
        return cached_blocks(tracks, self.settings.bin_count)

    def fit(self, tracks: DataFrame) -> list[Tree]:
        """Fit one tree per class on bin indices, using ``vessel_id``, ``class_code``, ``bins`` and ``log_odds``."""
        return fit_together(tracks.withColumn("model", lit(self.fold)), [self])[
            self.fold
        ]


def fit_together(
    tracks: DataFrame | Blocks, rounds: Sequence[BoostingRound]
) -> dict[int, list[Tree]]:
    """Batch :meth:`BoostingRound.fit` over folds sharing settings and features, each on the tracks of its ``model``."""
    builders = {
        fold_round.fold: [_Seat(fold_round, code) for code in CLASSES]
        for fold_round in rounds
    }
    roots = [
        _Wanted(builder, 0, 0)
        for fold_builders in builders.values()
        for builder in fold_builders
    ]
    _grow_trees(
        roots,
        partial(
            _block_histograms if isinstance(tracks, Blocks) else _histograms, tracks
        ),
    )
    return {
        fold: [builder.tree() for builder in fold_builders]
        for fold, fold_builders in builders.items()
    }


def _grow_trees(
    pending: list["_Wanted"],
    build_histograms: Callable[[Sequence["_Wanted"]], Sequence[np.ndarray]],
) -> None:
    batch_size = max(_CELLS_AT_ONCE // math.prod(pending[0].seat.shape), 1)
    while pending:
        # LIFO order limits how many parent histograms stay in memory for very deep trees.
        pending, batch = pending[:-batch_size], pending[-batch_size:]
        for (builder, node, depth, sibling, parent_histogram), histogram in zip(
            batch, build_histograms(batch)
        ):
            pending += builder.grow(node, depth, histogram)
            if sibling:
                pending += builder.grow(sibling, depth, parent_histogram - histogram)


class _Wanted(NamedTuple):
    """A pending node that needs a histogram. Non-root nodes also carry a ``sibling`` and the ``parent`` histogram."""

    seat: "_Seat"
    node: int
    depth: int
    sibling: int | None = None
    parent: np.ndarray | None = None


class _Seat:
    """Builds the tree for one class in one round, storing the ``Tree`` fields of each node."""

    def __init__(self, fold_round: BoostingRound, code: int) -> None:
        self.step = fold_round
        self.code = code
        self.nodes = [[LEAF, 0.0, LEAF, LEAF]]
        self.drawn = sample_features(
            fold_round.settings,
            fold_round.feature_count,
            fold_round.fold,
            code,
            fold_round.round_no,
        )
        self.shape = len(self.drawn), fold_round.settings.bin_count

    def fields(self) -> dict:
        """Return the tree spec passed to Spark, with no nodes marked as pending."""
        settings = self.step.settings
        total = sum(self.step.class_sizes)
        positives = self.step.class_sizes[self.code]
        is_balanced = settings.balanced and 0 < positives < total
        return {
            "code": self.code,
            "drawn": self.drawn,
            "salt": f"{settings.seed} {self.step.fold} {self.code} {self.step.round_no}",
            "share": settings.row_share,
            "inside": (total / 2 / positives if is_balanced else 1) / _FIXED_POINT_UNIT,
            "outside": (total / 2 / (total - positives) if is_balanced else 1)
            / _FIXED_POINT_UNIT,
            "tree": Tree.from_fields(list(zip(*self.nodes))).fields(),
            "first_cells": [None] * len(self.nodes),
        }

    def grow(self, node: int, depth: int, histogram: np.ndarray) -> Iterator[_Wanted]:
        """Split a leaf if the gain is sufficient, and yield its smaller child if either child could split further."""
        settings = self.step.settings
        totals = histogram[:, 0].sum(axis=1)
        self.nodes[node] = self._leaf(totals)
        if depth == settings.max_depth or not (
            split := self._best_split(histogram, totals)
        ):
            return
        feature_slot, threshold_bin = split
        left_sums = histogram[:, feature_slot, : threshold_bin + 1].sum(axis=1)
        child_sizes = {
            len(self.nodes): left_sums[0],
            len(self.nodes) + 1: totals[0] - left_sums[0],
        }
        self.nodes[node] = [
            self.drawn[feature_slot],
            float(threshold_bin),
            *child_sizes,
        ]
        self.nodes += [self._leaf(left_sums), self._leaf(totals - left_sums)]
        smaller, larger = sorted(child_sizes, key=child_sizes.get)
        if (
            depth + 1 < settings.max_depth
            and child_sizes[larger] >= 2 * settings.min_leaf_tracks
        ):
            yield _Wanted(self, smaller, depth + 1, larger, histogram)

    def tree(self) -> Tree:
        """Return the tree with its nodes renumbered in depth-first order."""
        ordered_nodes = []

        def copy_subtree(node: int) -> int:
            index, (feature, value, *children) = len(ordered_nodes), self.nodes[node]
            ordered_nodes.append([feature, value])
            ordered_nodes[index] += (
                children if feature == LEAF else map(copy_subtree, children)
            )
            return index

        copy_subtree(0)
        return Tree.from_fields(list(zip(*ordered_nodes)))

    def _leaf(self, sums: np.ndarray) -> list:
        _, hessian, residual = sums.tolist()
        value = (
            residual / hessian * self.step.settings.learning_rate if hessian else 0.0
        )
        return [LEAF, round(value / _FIXED_POINT_UNIT) * _FIXED_POINT_UNIT, LEAF, LEAF]

    def _best_split(
        self, histogram: np.ndarray, totals: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the sampled feature slot and threshold bin that most reduce the variance of the Newton steps.

        Ties go to the first candidate. Returns ``None`` if no split qualifies.
        """
        settings, (track_count, hessian, residual) = self.step.settings, totals.tolist()
        min_leaf_size = max(settings.min_leaf_tracks, 1)
        if track_count < 2 * min_leaf_size:
            return None
        left = histogram.cumsum(axis=2).reshape(len(_HISTOGRAM_FIELDS), -1)
        candidates = np.flatnonzero(
            (histogram[0].ravel() > 0)
            & (left[0] >= min_leaf_size)
            & (left[0] <= track_count - min_leaf_size)
        )
        if not len(candidates):
            return None
        left_hessians = left[1, candidates]
        left_residuals = left[2, candidates]
        step_diffs = left_residuals / left_hessians - (residual - left_residuals) / (
            hessian - left_hessians
        )
        gains = (
            (left_hessians / hessian)
            * ((hessian - left_hessians) / hessian)
            * step_diffs**2
        )
        if gains.max() < max(
            settings.min_split_gain / sum(self.step.class_sizes), _GAIN_TOLERANCE
        ):
            return None
        return divmod(int(candidates[gains.argmax()]), settings.bin_count)


def _tree_specs_by_model(wanted: Sequence[_Wanted]) -> list[list[dict]]:
    """Group the specs of trees with pending nodes by model, assigning consecutive histogram offsets in input order."""
    shape = wanted[0].seat.shape
    specs = {
        builder: builder.fields()
        for builder in dict.fromkeys(pending.seat for pending in wanted)
    }
    for index, pending in enumerate(wanted):
        specs[pending.seat]["first_cells"][pending.node] = index * math.prod(shape)
    models = range(max(builder.step.fold for builder in specs) + 1)
    return [
        [spec for builder, spec in specs.items() if builder.step.fold == model]
        for model in models
    ]


def _block_histograms(blocks: Blocks, wanted: Sequence[_Wanted]) -> list[np.ndarray]:
    """Compute the same histograms as :func:`_histograms` from packed blocks."""
    shape = wanted[0].seat.shape
    by_offset = blocks.add_up(_tree_specs_by_model(wanted), shape)
    empty = np.zeros((len(_HISTOGRAM_FIELDS), *shape), np.int64)
    return [
        by_offset.get(index * math.prod(shape), empty) for index in range(len(wanted))
    ]


def _histograms(tracks: DataFrame, wanted: Sequence[_Wanted]) -> np.ndarray:
    """Aggregate ``_HISTOGRAM_FIELDS`` by sampled feature and bin for each pending node."""
    shape = wanted[0].seat.shape
    gradients = _seated_rows(
        tracks, _tree_specs_by_model(wanted), max(pending.depth for pending in wanted)
    )
    # Referencing each column in the generator makes Spark evaluate it once per track instead of once per cell.
    # Keys and terms are never null; making them non-nullable with coalesce avoids a null check per cell.
    features_sql = (
        "IF(first_cell >= 0 AND weight + abs(pull) + size(bins) > 0, drawn, NULL)"
    )
    cells = gradients.selectExpr(
        "first_cell",
        "weight",
        "pull",
        "bins",
        f"posexplode({features_sql}) AS (slot, place)",
    )
    by_cell = cells.groupBy(
        expr(f"coalesce(first_cell + slot * {shape[1]} + bins[place], 0) AS cell")
    )
    sums = by_cell.agg(
        *map(expr, ("count(*) AS tracks", "sum(weight) AS weight", "sum(pull) AS pull"))
    ).toArrow()
    histograms = np.zeros(
        (len(_HISTOGRAM_FIELDS), len(wanted) * math.prod(shape)), np.int64
    )
    histograms[:, sums["cell"].to_numpy()] = [
        sums[name].to_numpy() for name in _HISTOGRAM_FIELDS
    ]
    return histograms.reshape(len(_HISTOGRAM_FIELDS), len(wanted), *shape).swapaxes(
        0, 1
    )


def _seated_rows(
    tracks: DataFrame, seats: Sequence[Sequence[dict]], depth: int
) -> DataFrame:
    """Return one row of gradient statistics per track and tree spec of its model.

    ``first_cell`` is null unless the track is sampled and reaches a pending node. Everything that varies between
    rounds is passed in a single literal, so Spark can reuse the generated code.
    """
    with_specs = tracks.select(
        "*", inline(get(from_json(lit(json.dumps(seats)), _TREE_SPECS_TYPE), "model"))
    )
    terms = {
        "weight": f"greatest(chance * (1 - chance), {MIN_HESSIAN}D)",
        "pull": "(double(class_code = code) - chance)",
    }
    return with_leaf(with_specs, "tree", "bins", depth).selectExpr(
        "bins",
        "drawn",
        "IF(pmod(xxhash64(salt, vessel_id), 1L << 32) < share * (1L << 32), first_cells[_leaf], NULL) AS first_cell",
        "1 / (1 + exp(-log_odds[code])) AS chance",
        "IF(class_code = code, inside, outside) AS units",
        *(
            f"coalesce(bigint(rint(units * {term})), 0) AS {name}"
            for name, term in terms.items()
        ),
    )
