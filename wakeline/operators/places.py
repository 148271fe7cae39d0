"""Per-vessel visit counts and fleet-wide codes for exact positions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from wakeline.columns import COORDINATES, TABLE_ORDER, VESSEL_KEY
from wakeline.functions.positions import has_position, position_key
from wakeline.functions.speeds import count_stops
from wakeline.operators.ranking import with_dense_codes
from wakeline.sources.workspace import cut_lineage


def place_profile(
    points: DataFrame, keys: Sequence[str] = VESSEL_KEY, peaks: Sequence[str] = ()
) -> DataFrame:
    """Count each track's reports, stops, distinct positions and distinct stop positions, and find its modal position.

    Ties for the modal position are broken by smallest x, then y. Also returns the maximum of each measure in ``peaks``.
    Reports are pre-aggregated per position to avoid skew from long tracks or busy berths.
    """
    visits = points.groupBy(*keys, *COORDINATES).agg(
        count("*").alias("reports"),
        count_stops(),
        *(F.max(measure).alias(measure) for measure in peaks),
    )
    modal_position = F.min(
        when(has_position(), struct((-col("reports")).alias("rarity"), *COORDINATES))
    )
    return visits.groupBy(*keys).agg(
        F.sum("reports").alias("point_count"),
        F.sum("stop_count").alias("stop_count"),
        count_if(has_position()).alias("distinct_positions"),
        count_if(has_position() & (col("stop_count") > 0)).alias("distinct_stops"),
        modal_position["x"].alias("modal_x"),
        modal_position["y"].alias("modal_y"),
        coalesce(-modal_position["rarity"], lit(0)).alias("modal_count"),
        *(F.max(measure).alias(f"{measure}_max") for measure in peaks),
    )


def with_position_codes(
    points: DataFrame, row_id: Sequence[str] = TABLE_ORDER
) -> DataFrame:
    """Replace ``x`` and ``y`` with ``position_key`` and its dense ``position_code``, dropping rows without a position."""
    keyed = points.filter(has_position()).withColumn(
        "position_key", position_key(col("x"), col("y"))
    )
    return with_dense_codes(
        keyed.drop(*COORDINATES), "position_key", "position_code", row_id
    )


def position_code_table(points: DataFrame) -> DataFrame:
    """Return each distinct ``x``, ``y`` pair with the ``position_code`` that :func:`with_position_codes` assigns it."""
    positions = points.filter(has_position()).select(*COORDINATES).distinct()
    keyed = cut_lineage(
        positions.withColumn("position_key", position_key(col("x"), col("y")))
    )
    return with_dense_codes(keyed, "position_key", "position_code", row_id=()).drop(
        "position_key"
    )
