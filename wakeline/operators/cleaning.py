"""Transform raw position reports into cleaned tracks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, first

from wakeline.columns import TABLE_ORDER, VESSEL_KEY
from wakeline.functions.speeds import SPEED_LIMIT
from wakeline.operators.points import drop_speed_outliers, with_finite_measures
from wakeline.operators.smoothing import SMOOTHERS
from wakeline.operators.steps import STEP_REACH, add_steps
from wakeline.operators.thinning import Thinning
from wakeline.operators.tracks import Tracks


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning settings: the speed at or above which reports are dropped, the smoother name, and the downsampling rule."""

    speed_limit: float = SPEED_LIMIT
    smoother: str = "median"
    thinning: Thinning = Thinning()

    def __post_init__(self) -> None:
        if self.smoother not in SMOOTHERS:
            raise ValueError(
                f"Unknown smoother {self.smoother}; there are {', '.join(SMOOTHERS)}"
            )


def clean_reports(
    reports: DataFrame,
    keys: Sequence[str] = VESSEL_KEY,
    order: Sequence[str] = TABLE_ORDER,
    rules: CleaningRules = CleaningRules(),
) -> Tracks:
    """Drop speed outliers, smooth, downsample dense tracks, then compute steps and zero the speed when stationary.

    Order matters: smoothing must see only valid speeds, and steps connect the rows that remain after downsampling.
    The whole pipeline takes one shuffle. ``reports`` needs the four measure columns and ``ts``. If it has a ``label``,
    the first remaining row of each track carries the label of the track's first valid report as ``opening_label``.
    """
    valid_reports = with_finite_measures(
        drop_speed_outliers(reports, rules.speed_limit)
    )
    return clean_plausible_tracks(Tracks.of(valid_reports, keys, order), rules)


def clean_plausible_tracks(
    tracks: Tracks, rules: CleaningRules = CleaningRules()
) -> Tracks:
    """Like :func:`clean_reports`, for tracks already free of speed outliers and non-finite measures."""
    smoother = SMOOTHERS[rules.smoother]

    def clean(df: DataFrame, window: WindowSpec) -> DataFrame:
        if "label" in df.columns:
            unbounded_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            df = df.withColumn("opening_label", first("label").over(unbounded_window))
        downsampled = smoother.apply(df, window).filter(
            rules.thinning.keeps(col("pos"), col("track_points"))
        )
        return add_steps(downsampled, window)

    # Downsampling drops at most every other row, so it can double the lookback needed to compute steps.
    return tracks.along(clean, smoother.reach + 2 * STEP_REACH, numbered=True)
