"""Column expressions for validating speeds, detecting stops and binning speeds into bands."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, when

# Reported speeds at or above this limit, in knots, are treated as errors for a fishing vessel.
SPEED_LIMIT = 13.0

# Edges of the five speed bands, in knots. Lower bounds are exclusive and upper bounds are inclusive.
BAND_EDGES = (0, 1, 2, 6, 8, 15)

BAND_COUNTS = tuple(f"speed_bin{band}" for band in range(1, len(BAND_EDGES)))
BAND_SHARES = tuple(f"speed_binr{band}" for band in range(1, len(BAND_EDGES)))


def is_plausible(speed: Column, limit: float = SPEED_LIMIT) -> Column:
    """Check whether the speed is finite and below the limit. Uses two comparisons to allow Parquet predicate pushdown."""
    return (speed < limit) & (speed > -math.inf)


def is_stopped(speed: Column) -> Column:
    """Check whether the speed is zero."""
    return speed == 0


def speed_band(speed: Column, edges: Sequence[float] = BAND_EDGES) -> Column:
    """Return the zero-based band index, or null for a speed outside all bands, such as zero."""
    bands = enumerate(pairwise(edges))
    return coalesce(
        *(when((speed > low) & (speed <= high), band) for band, (low, high) in bands)
    )


def count_stops() -> Column:
    """Count rows with a ``speed`` of zero, as the aggregate ``stop_count``."""
    return count_if(is_stopped(col("speed"))).alias("stop_count")


def count_bands() -> list[Column]:
    """Count rows in each ``speed`` band, as the aggregates ``speed_bin1`` to ``speed_bin5``."""
    band = speed_band(col("speed"))
    return [
        count_if(band == index).alias(name) for index, name in enumerate(BAND_COUNTS)
    ]
