"""Numeric column expressions that return null for undefined results."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, when


def finite(value: Column) -> Column:
    """Replace NaN and infinity with null. Adding zero normalizes -0.0 to 0.0, so equal numbers have the same hash."""
    return when(F.abs(value) < math.inf, value + 0.0)


def whole_part(value: Column) -> Column:
    """Truncate the value toward zero, returning null if it overflows a 64-bit integer."""
    return when(value < 2.0**63, value.try_cast("bigint"))


def total(columns: Sequence[Column]) -> Column:
    """Sum the columns row-wise, returning null if any is null."""
    return reduce(add, columns)


def argmax_with_tolerance(columns: Sequence[Column], tolerance: float = 0.0) -> Column:
    """Return the index of the first column whose value is within ``tolerance`` of the maximum."""
    max_value = greatest(*columns)
    return coalesce(
        *(
            when(max_value - value <= tolerance, index)
            for index, value in enumerate(columns)
        )
    )
