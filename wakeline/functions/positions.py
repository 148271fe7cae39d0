"""Column expressions for planar positions. ``x`` and ``y`` may use any unit, provided it is the same for both."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, floor, sqrt
from pyspark.sql.types import StringType


def has_position() -> Column:
    """Check whether both ``x`` and ``y`` are non-null."""
    return col("x").isNotNull() & col("y").isNotNull()


def planar_distance(x_diff: Column, y_diff: Column) -> Column:
    """Compute the Euclidean distance from coordinate differences."""
    return sqrt(x_diff * x_diff + y_diff * y_diff)


def grid_cell(cell_size: float) -> list[Column]:
    """Return the position's ``cell_x`` and ``cell_y`` indices on a square grid with spacing ``cell_size``."""
    return [
        floor(col("x") / cell_size).alias("cell_x"),
        floor(col("y") / cell_size).alias("cell_y"),
    ]


def position_key(x: Column, y: Column) -> Column:
    """Build an exact ``<x>_<y>`` key, formatting each double as the shortest plain decimal that round-trips.

    A cast cannot do this: the JVM switches to scientific notation at ten million and, before Java 19, adds extra digits.
    """
    return arrow_udf(_concat_coordinates, StringType())(x, y)


def _concat_coordinates(x: pa.Array, y: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        _format_plain_decimals(x), _format_plain_decimals(y), "_"
    )


def _format_plain_decimals(values: pa.Array) -> pa.Array:
    text = pc.add(values, 0.0).cast(pa.string())
    text = pc.if_else(
        pc.match_substring(text, "."), text, pc.binary_join_element_wise(text, ".0", "")
    )
    has_exponent = pc.match_substring(text, "e").fill_null(False)
    plain_decimals = [
        np.format_float_positional(value, trim="0")
        for value in values.filter(has_exponent).to_pylist()
    ]
    return pc.replace_with_mask(
        text, has_exponent, pa.array(plain_decimals, pa.string())
    )
