"""Vectorised gradient boosting over columnar *blocks* of tracks.

Grouping by histogram cell costs a row and a hash lookup per track and feature. A block instead stores the bins of
thousands of one model's tracks in a single feature-major record, so a task updates its histograms by array indexing.
Blocks also store the log-odds, so the tracks stay packed and cached between boosting rounds.

Blocks use an RDD to avoid query planning overhead: each tree level is a short job that runs thousands of times.
"""

import operator
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, transform, xxhash64

from wakeline.functions.gear import CLASSES
from wakeline.models.trees import MIN_HESSIAN, Tree

_PACKED_SCHEMA = (
    "model int, ids binary, folds binary, codes binary, log_odds binary, bins binary"
)
_UNPACKED_SCHEMA = (
    "vessel_id bigint, model int, fold int, class_code int, log_odds array<double>"
)

# Above this partition count, partial histograms are merged on the executors before being collected.
_MOST_UNMERGED_PARTITIONS = 12

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


class _Block(NamedTuple):
    """A batch of one model's tracks, all training or all held-out. ``log_odds`` and ``bins`` have a column per track."""

    model: int
    ids: np.ndarray
    folds: np.ndarray
    codes: np.ndarray
    log_odds: np.ndarray
    bins: np.ndarray

    @property
    def is_held_out(self) -> bool:
        return self.folds[0] == self.model


class Blocks:
    """The cached blocks of all models that are still training."""

    def __init__(self, spark: SparkSession, blocks: RDD) -> None:
        self.spark = spark
        self.cached = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.partitions = blocks.getNumPartitions()
        self._seeds = {}

    def add_up(
        self, tree_specs: Sequence[Sequence[dict]], shape: tuple[int, int]
    ) -> dict[int, np.ndarray]:
        """Build the count, Hessian and negative gradient histograms of non-empty pending nodes, keyed by cell offset."""
        seeds = self._hashed(
            [
                spec["salt"]
                for model_specs in tree_specs
                for spec in model_specs
                if spec["share"] < 1
            ]
        )

        def aggregate_partition(
            blocks: Iterator[_Block],
        ) -> Iterator[tuple[int, np.ndarray]]:
            accumulators = {}
            for block in blocks:
                if block.model >= len(tree_specs) or block.is_held_out:
                    continue
                if block.model not in accumulators:
                    accumulators[block.model] = [
                        _HistogramAccumulator(spec, shape, seeds.get(spec["salt"]))
                        for spec in tree_specs[block.model]
                    ]
                for acc in accumulators[block.model]:
                    acc.add(block)
            return (
                node
                for model_accs in accumulators.values()
                for acc in model_accs
                for node in acc.filled_nodes()
            )

        partials = self.cached.mapPartitions(aggregate_partition)
        histograms = {}
        if self.partitions > _MOST_UNMERGED_PARTITIONS:
            reducer_count = min(self.partitions, partials.context.defaultParallelism)
            cell_count = shape[0] * shape[1]
            partials = partials.reduceByKey(
                operator.add, reducer_count, lambda offset: offset // cell_count
            )
        for offset, sums in partials.collect():
            histograms[offset] = (
                histograms[offset] + sums if offset in histograms else sums
            )
        return histograms

    def add_trees(
        self, trees: Mapping[int, Sequence[Tree]]
    ) -> list[tuple[int, int, int, float]]:
        """Update the log-odds with one round of trees, drop models absent from ``trees``, and evaluate held-out tracks.

        Returns (model, confusion matrix cell, track count, total log loss) for each non-empty cell of each block.
        """

        def update_log_odds(blocks: Iterator[_Block]) -> Iterator[_Block]:
            for block in blocks:
                if block.model in trees:
                    leaf_values = [
                        tree.value[tree.leaves(block.bins)]
                        for tree in trees[block.model]
                    ]
                    yield block._replace(log_odds=block.log_odds + leaf_values)

        previous, self.cached = self.cached, self.cached.mapPartitions(
            update_log_odds
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self.cached.mapPartitions(_held_out_confusion_cells).collect()
        finally:
            previous.unpersist()

    def log_odds(self) -> DataFrame:
        """Return one row per track and model, with its fold, class and current log-odds."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                _block(np.uint8, *row.values())
                for batch in batches
                for row in batch.to_pylist()
            ):
                offsets = np.arange(0, block.log_odds.size + 1, len(CLASSES))
                log_odds = pa.ListArray.from_arrays(offsets, block.log_odds.T.ravel())
                models = np.full(len(block.ids), block.model, np.int32)
                keys = {
                    "vessel_id": block.ids,
                    "model": models,
                    "fold": block.folds,
                    "class_code": block.codes,
                }
                yield pa.record_batch(keys | {"log_odds": log_odds})

        without_bins = self.cached.map(
            lambda block: (
                block.model,
                *(array.tobytes() for array in block[1:-1]),
                b"",
            )
        )
        return self.spark.createDataFrame(without_bins, _PACKED_SCHEMA).mapInArrow(
            unpack, _UNPACKED_SCHEMA
        )

    def _hashed(self, salts: list[str]) -> dict[str, int]:
        if not self._seeds.keys() >= set(salts):
            hashes = self.spark.range(1, numPartitions=1).select(
                transform(lit(salts), lambda x: xxhash64(x))
            )
            self._seeds = dict(zip(salts, hashes.first()[0]))
        return self._seeds


@contextmanager
def cached_blocks(tracks: DataFrame, bin_count: int) -> Iterator[Blocks]:
    """Pack tracks into cached blocks without a shuffle, and unpersist them on exit.

    ``tracks`` needs ``vessel_id``, ``model``, ``fold``, ``class_code``, ``log_odds`` and ``bins``.
    """
    bin_dtype = np.min_scalar_type(bin_count - 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            models, ids, folds, codes = (
                column.to_numpy() for column in batch.columns[:4]
            )
            log_odds, bins = (
                column.flatten().to_numpy().reshape(len(batch), -1)
                for column in batch.columns[4:]
            )
            fields = {
                "ids": ids,
                "folds": folds,
                "codes": codes,
                "log_odds": log_odds,
                "bins": bins.astype(bin_dtype),
            }
            block_keys = 2 * models + (folds == models)
            for key in np.unique(block_keys):
                packed = {
                    name: [field[block_keys == key].T.tobytes()]
                    for name, field in fields.items()
                }
                yield pa.record_batch({"model": np.int32([key // 2])} | packed)

    df = tracks.selectExpr(
        "model", "bigint(vessel_id)", "int(fold)", "int(class_code)", "log_odds", "bins"
    )
    packed = df.mapInArrow(pack, _PACKED_SCHEMA).rdd
    blocks = Blocks(
        tracks.sparkSession, packed.map(lambda row: _block(bin_dtype, *row))
    )
    try:
        yield blocks
    finally:
        blocks.cached.unpersist()


def _block(bin_dtype: np.dtype, model: int, *fields: bytes) -> _Block:
    ids, folds, codes, log_odds, bins = map(
        np.frombuffer, fields, (np.int64, np.int32, np.int32, np.float64, bin_dtype)
    )
    return _Block(
        model,
        ids,
        folds,
        codes,
        log_odds.reshape(-1, len(ids)),
        bins.reshape(-1, len(ids)),
    )


def _held_out_confusion_cells(
    blocks: Iterator[_Block],
) -> Iterator[tuple[int, int, int, float]]:
    for block in (candidate for candidate in blocks if candidate.is_held_out):
        cells = block.codes * len(CLASSES) + block.log_odds.argmax(axis=0)
        inverse_probs = 1 + np.exp(-block.log_odds)
        losses = np.log(
            (1 / inverse_probs).sum(axis=0)
            * inverse_probs[block.codes, np.arange(len(cells))]
        )
        for cell in np.unique(cells).tolist():
            yield block.model, cell, int((cells == cell).sum()), float(
                losses[cells == cell].sum()
            )


def _xxhash64(seed: int, ids: np.ndarray) -> np.ndarray:
    """Reproduce Spark's ``xxhash64(salt, id)`` for each id, where ``seed`` is ``xxhash64(salt)``."""
    prime1, prime2, prime3, prime4, _ = map(np.uint64, _XXH64_PRIMES)
    hashes = ids.view(np.uint64) * prime2
    hashes = (hashes << 31 | hashes >> 33) * prime1 ^ np.uint64(
        (seed + _XXH64_PRIMES[4] + 8) % 2**64
    )
    hashes = (hashes << 27 | hashes >> 37) * prime1 + prime4
    hashes = (hashes ^ hashes >> 33) * prime2
    hashes = (hashes ^ hashes >> 29) * prime3
    return hashes ^ hashes >> 32


class _HistogramAccumulator:
    """Accumulates one task's histograms for a tree's pending nodes, stored contiguously per feature."""

    def __init__(self, spec: dict, shape: tuple[int, int], seed: int | None) -> None:
        self.seat = spec
        self.seed = seed
        self.bin_count = shape[1]
        self.tree = Tree.from_fields(spec["tree"].values())
        pending_nodes = [
            node
            for node, offset in enumerate(spec["first_cells"])
            if offset is not None
        ]
        self.first_cells = [spec["first_cells"][node] for node in pending_nodes]
        self.starts = np.full(len(spec["first_cells"]), -1)
        self.starts[pending_nodes] = np.arange(len(pending_nodes)) * self.bin_count
        self.sums = np.zeros(
            (shape[0], 3, len(pending_nodes) * self.bin_count), np.int64
        )

    def add(self, block: _Block) -> None:
        """Accumulate the tracks that are in the tree's row sample and reach a pending node."""
        spec = self.seat
        offsets = self.starts[self.tree.leaves(block.bins)]
        selected = np.flatnonzero(offsets >= 0)
        if spec["share"] < 1:
            selected = selected[
                _xxhash64(self.seed, block.ids[selected]) % 2**32
                < spec["share"] * 2**32
            ]
        offsets = offsets[selected]
        is_positive = block.codes[selected] == spec["code"]
        probs = 1 / (1 + np.exp(-block.log_odds[spec["code"], selected]))
        terms = np.maximum(probs * (1 - probs), MIN_HESSIAN), is_positive - probs
        hessians, residuals = np.rint(
            np.where(is_positive, spec["inside"], spec["outside"]) * terms
        ).astype(np.int64)
        for feature_index, (counts, hessian_sums, residual_sums) in zip(
            spec["drawn"], self.sums
        ):
            cells = offsets + block.bins[feature_index].take(selected)
            counts += np.bincount(cells, minlength=len(counts))
            np.add.at(hessian_sums, cells, hessians)
            np.add.at(residual_sums, cells, residuals)

    def filled_nodes(self) -> Iterator[tuple[int, np.ndarray]]:
        by_node = self.sums.reshape(len(self.sums), 3, -1, self.bin_count).transpose(
            2, 1, 0, 3
        )
        return (
            (offset, sums.copy())
            for offset, sums in zip(self.first_cells, by_node)
            if sums[0, 0].any()
        )
