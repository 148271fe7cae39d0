"""*Runs*: stretches of a group's distinct values in order, with the weight of each, held as arrays in a single row."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wakeline.functions.batched import batched_function
from wakeline.functions.descriptions import QUANTILES, sum_weights_by_value

# The fields of a description that are read off at a share of the sorted values.
ORDER_STATISTICS = {"min": 0.0, "max": 1.0, **QUANTILES}

_COUNT_FIELDS = "measure int, value double, weight bigint"
_RUN_FIELDS = (
    "_values array<double>, _weights array<bigint>, _weight bigint, _sum double"
)
_PARTIAL_STATS_FIELDS = """
    m1 double, m2 double, m3 double, m4 double, mad double, mode double, mode_weight bigint,
    below array<double>, above array<double>
"""


def count_in_batches(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the rows' ``weight`` by ``measure`` and ``value``, within each stretch of one group in an Arrow batch.

    Nothing is shuffled, so a value can have several rows. They come out in the order that :func:`gather_runs` packs.
    """
    keys = list(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            first_rows = np.maximum.accumulate(
                np.arange(len(batch)) * _group_start_mask(batch, keys)
            )
            weights = batch["weight"].to_numpy().astype(np.int64)
            for number, name in enumerate(measures):
                # Adding zero turns -0.0 into 0.0, as grouping does.
                values = batch[name].to_numpy(zero_copy_only=False) + 0.0
                known = ~np.isnan(values)
                owners, distinct, sums = sum_weights_by_value(
                    first_rows[known], values[known], weights[known]
                )
                counts = {
                    "measure": np.full(len(sums), number, np.int32),
                    "value": distinct,
                    "weight": sums,
                }
                yield pa.record_batch(
                    {key: batch[key].take(owners) for key in keys} | counts
                )

    schema = StructType([*rows.select(keys).schema, *StructType.fromDDL(_COUNT_FIELDS)])
    return rows.select(*keys, *measures, "weight").mapInArrow(count, schema)


def _group_start_mask(batch: pa.RecordBatch, group: Sequence[str]) -> np.ndarray:
    is_start = np.arange(len(batch)) == 0
    for key in batch.select(group).columns:
        is_start[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
    return is_start


def split_into_runs(
    ordered: DataFrame, group: Sequence[str], most_values: int
) -> DataFrame:
    """Cut sorted rows of ``value`` and ``weight`` into runs, none longer than ``most_values`` or an Arrow batch.

    A run has its ``_values`` and ``_weights``, the total ``_weight``, and the weighted ``_sum``.
    """
    group = list(group)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_start = _group_start_mask(batch, group) | (
                np.arange(len(batch)) % most_values == 0
            )
            starts, values, weights = (
                np.flatnonzero(is_start),
                batch["value"].to_numpy(),
                batch["weight"].to_numpy(),
            )
            offsets = np.append(starts, len(batch))
            yield pa.record_batch(
                {
                    **{name: batch[name].take(starts) for name in group},
                    "_values": pa.ListArray.from_arrays(offsets, values),
                    "_weights": pa.ListArray.from_arrays(offsets, weights),
                    "_weight": np.add.reduceat(weights, starts),
                    "_sum": np.add.reduceat(weights * values, starts),
                }
            )

    return ordered.mapInArrow(
        gather,
        StructType([*ordered.select(group).schema, *StructType.fromDDL(_RUN_FIELDS)]),
    )


def describe_runs(start: str, size: str, centre: Column) -> Column:
    """The piece that a run adds to the description of a group with ``size`` values, if it begins at place ``start``.

    Values that lie before place 0 or beyond the size don't count. ``m1`` to ``m4`` and ``mad`` are sums of deviations
    from the ``centre``. ``below`` and ``above`` are the neighbours of the ``ORDER_STATISTICS``, null if in another run.
    """
    fields = StructType.fromDDL(_PARTIAL_STATS_FIELDS)
    arrow_type = to_arrow_type(fields)

    def describe(
        values: pa.Array,
        weights: pa.Array,
        starts: pa.Array,
        sizes: pa.Array,
        centres: pa.Array,
    ) -> pa.Array:
        arrays = (
            [run.values.to_numpy() for run in lists] for lists in (values, weights)
        )
        numbers = (column.to_pylist() for column in (starts, sizes, centres))
        return pa.array(list(map(_describe_run, *arrays, *numbers)), arrow_type)

    return batched_function(describe, fields)(
        "_values", "_weights", start, size, centre
    )


def _describe_run(
    values: np.ndarray, weights: np.ndarray, start: int, size: int, centre: float
) -> dict:
    edges = np.clip(np.cumsum(np.append(start, weights)), 0, size)
    counted = np.diff(edges)
    deviations = values - centre
    # A trimmed value may be so far out that its powers overflow.
    deviations[counted == 0] = 0
    squares = deviations * deviations
    places = np.array(list(ORDER_STATISTICS.values())) * (size - 1)
    terms = {
        "m1": deviations,
        "m2": squares,
        "m3": squares * deviations,
        "m4": squares**2,
        "mad": np.abs(deviations),
    }

    def values_at(whole_places: np.ndarray) -> list[float | None]:
        found = np.searchsorted(edges, whole_places, "right") - 1
        return [
            values[number] if 0 <= number < len(values) else None for number in found
        ]

    return {
        **{name: np.sum(counted * term) for name, term in terms.items()},
        "mode": values[counted.argmax()],
        "mode_weight": counted.max(),
        "below": values_at(np.floor(places)),
        "above": values_at(np.ceil(places)),
    }
