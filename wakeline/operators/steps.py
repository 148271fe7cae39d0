"""Deltas between consecutive reports in a track. Heading deltas do not wrap around: 359 to 1 is -358."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, lag, when

from wakeline.columns import MEASURES
from wakeline.functions.positions import planar_distance
from wakeline.functions.times import elapsed_seconds, hourly_rate
from wakeline.operators.tracks import Tracks

DIFFS = tuple(f"{measure}_diff" for measure in MEASURES)

# ``speed_diff`` depends on the previous row's step distance, so it needs a two-row lookback.
STEP_REACH = 2


def _lagged_diff(measure: str, window: WindowSpec, rows_back: int = 0) -> Column:
    end_value = lag(measure, rows_back).over(window) if rows_back else col(measure)
    return end_value - lag(measure, rows_back + 1).over(window)


def differences(window: WindowSpec) -> dict[str, Column]:
    """Return the ``DIFFS`` expressions: each measure minus its previous value. Timestamps are not required."""
    return {
        name: _lagged_diff(measure, window) for name, measure in zip(DIFFS, MEASURES)
    }


def _zero_at_rest(speed: Column, distance: Column) -> Column:
    return when(distance == 0, 0.0).otherwise(speed)


def add_changes(rows: DataFrame, window: WindowSpec, **others: Column) -> DataFrame:
    """Add the signed ``DIFFS``, elapsed ``seconds``, ``step`` distance and ``implied_speed`` since the previous row.

    Extra columns in ``others`` are computed in the same window pass.
    """
    diffs = differences(window)
    return (
        rows.withColumns(
            {
                **diffs,
                "seconds": elapsed_seconds(lag("ts").over(window), col("ts")),
                **others,
            }
        )
        .withColumn("step", planar_distance(col("x_diff"), col("y_diff")))
        .withColumn("implied_speed", hourly_rate(col("step"), col("seconds")))
    )


def add_steps(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Apply :func:`add_changes`, set ``speed`` to 0 where the vessel has not moved and recompute ``speed_diff``."""
    prev_distance = planar_distance(
        _lagged_diff("x", window, rows_back=1), _lagged_diff("y", window, rows_back=1)
    )
    deltas_df = add_changes(
        rows,
        window,
        _last_speed=_zero_at_rest(lag("speed").over(window), prev_distance),
    )
    speed = _zero_at_rest(col("speed"), col("step"))
    return deltas_df.withColumns(
        {"speed": speed, "speed_diff": speed - col("_last_speed")}
    ).drop("_last_speed")


def with_changes(tracks: Tracks) -> Tracks:
    """Apply :func:`add_changes` to every track."""
    return tracks.along(add_changes, reach=1)


def with_steps(tracks: Tracks) -> Tracks:
    """Apply :func:`add_steps` to every track."""
    return tracks.along(add_steps, STEP_REACH)


def with_hourly_rates(tracks: Tracks, measures: Sequence[str] = MEASURES) -> Tracks:
    """Add ``<measure>_rate``: the absolute change per hour since the previous row, or null if no time elapsed."""
    rate_cols = {
        f"{measure}_rate": hourly_rate(col(f"{measure}_diff"), col("seconds"))
        for measure in measures
    }
    return with_changes(tracks).transform(lambda rows: rows.withColumns(rate_cols))
