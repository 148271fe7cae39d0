"""Five-point smoothing filters. Each measure is smoothed independently, and any null in the window yields null."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import expr, inline, lead, lit

from wakeline.columns import MEASURES
from wakeline.operators.tracks import Tracks

# Moving average weights for row offsets -2 to +2.
KERNEL_WEIGHTS = (0.1, 0.2, 0.4, 0.2, 0.1)

# The residuals of a cubic fit to five equally spaced values are their fourth difference times these coefficients.
_RESIDUAL_COEFFICIENTS = (1 / 70, -4 / 70, 6 / 70, -4 / 70, 1 / 70)

_IN_TRACK = "_in_track"


def _neighbour_column(name: str, offset: int) -> str:
    """Return the name of the lead or lag column that holds ``name`` at the given row ``offset``."""
    return (
        name
        if offset == 0
        else f"_{name}_{'ahead' if offset > 0 else 'behind'}_{abs(offset)}"
    )


def _five_point_window(measure: str, row_index: int = 2) -> list[str]:
    """Return the column names for a five-row window with the current row at ``row_index``."""
    return [
        _neighbour_column(measure, offset)
        for offset in range(-row_index, 5 - row_index)
    ]


def _running_median(measure: str) -> str:
    """Build SQL for the five-point running median.

    The minimum and maximum of any four values can be discarded, which reduces it to a median of three.
    """
    a, b, c, d, e = _five_point_window(measure)
    middle_pair = f"greatest(least({a}, {b}), least({c}, {d})), least(greatest({a}, {b}), greatest({c}, {d}))"
    median = f"greatest(least({middle_pair}), least(greatest({middle_pair}), {e}))"
    return f"IF({a} + {b} + {c} + {d} + {e} IS NULL, NULL, {median})"


def _moving_average(measure: str) -> str:
    return " + ".join(
        f"{weight}D * {value}"
        for weight, value in zip(KERNEL_WEIGHTS, _five_point_window(measure))
    )


def _savitzky_golay(measure: str) -> str:
    """Build SQL for the Savitzky-Golay filter: the current value minus its residual from a five-point cubic fit."""

    def fitted_sql(row_index: int) -> str:
        a, b, c, d, e = _five_point_window(measure, row_index)
        return f"{measure} - ({a} + {e} - 4 * ({b} + {d}) + 6 * {c}) * {_RESIDUAL_COEFFICIENTS[row_index]}D"

    return f"""CASE
        WHEN _rows_behind + _rows_ahead < 4 THEN {measure}
        WHEN _rows_behind = 0 THEN {fitted_sql(0)}
        WHEN _rows_behind = 1 THEN {fitted_sql(1)}
        WHEN _rows_ahead = 1 THEN {fitted_sql(3)}
        WHEN _rows_ahead = 0 THEN {fitted_sql(4)}
        ELSE {fitted_sql(2)} END"""


def _with_neighbours(
    df: DataFrame, window: WindowSpec, measures: Sequence[str], reach: int
) -> DataFrame:
    """Add lead and lag columns up to ``reach`` rows away, and count the rows in that range on each side.

    Each neighbouring value is computed once and defaults to 0 beyond the ends of the track.
    """
    neighbour_cols = {
        _neighbour_column(name, offset): lead(name, offset, 0).over(window)
        for name, offset in product((*measures, _IN_TRACK), range(-reach, reach + 1))
        if offset
    }

    def row_count_sql(direction: int) -> str:
        return (
            " + ".join(
                _neighbour_column(_IN_TRACK, direction * distance)
                for distance in range(1, reach + 1)
            )
            or "0"
        )

    neighbours_df = df.withColumn(_IN_TRACK, lit(1)).withColumns(neighbour_cols)
    return neighbours_df.selectExpr(
        "*",
        f"{row_count_sql(-1)} AS _rows_behind",
        f"{row_count_sql(1)} AS _rows_ahead",
    )


@dataclass(frozen=True)
class Smoother:
    """A smoothing filter: ``formula`` builds its SQL, and ``reach`` is the number of rows it reads on each side."""

    formula: Callable[[str], str]
    reach: int

    def apply(
        self, df: DataFrame, window: WindowSpec, measures: Sequence[str] = MEASURES
    ) -> DataFrame:
        """Replace the measures with their smoothed values over the window."""
        select_exprs = (
            f"{self.formula(name)} AS {name}" if name in measures else f"`{name}`"
            for name in df.columns
        )
        return _with_neighbours(df, window, measures, self.reach).selectExpr(
            *select_exprs
        )


# ``median`` and ``kernel`` zero-pad the ends of a track. ``cubic`` fits the first or last five values instead,
# and leaves tracks with fewer than five rows unchanged.
SMOOTHERS = {
    "none": Smoother(lambda measure: measure, reach=0),
    "median": Smoother(_running_median, reach=2),
    "cubic": Smoother(_savitzky_golay, reach=4),
    "kernel": Smoother(_moving_average, reach=2),
}


def smooth_tracks(
    tracks: Tracks, method: str = "median", measures: Sequence[str] = MEASURES
) -> Tracks:
    """Smooth the measures of every track with one of the ``SMOOTHERS``."""
    smoother = SMOOTHERS[method]
    return tracks.along(
        lambda df, window: smoother.apply(df, window, measures), smoother.reach
    )


def smoothing_changes(
    tracks: Tracks,
    methods: Sequence[str] = ("median", "cubic", "kernel"),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute the mean and maximum absolute change per smoothing method and measure.

    Edge rows (the first and last two of a track) are reported separately from interior rows.
    All methods share one window pass and one aggregation.
    """
    reach = max(2, *(SMOOTHERS[method].reach for method in methods))
    neighbours_df = tracks.along(
        lambda df, window: _with_neighbours(df, window, measures, reach), reach
    ).points
    offsets = range(-reach, reach + 1)

    # Unpivot to one row per measure so each formula appears once, keeping the generated code small enough to compile.
    def struct_sql(measure: str) -> str:
        fields = ", ".join(
            f"{_neighbour_column(measure, offset)} AS {_neighbour_column('value', offset)}"
            for offset in offsets
        )
        return f"struct('{measure}' AS measure, {fields})"

    def summary_sql(method: str) -> str:
        finite_change = f"IF({method} < double('inf'), {method}, NULL)"
        return f"""struct('{method}' AS method, measure, at_edge,
            count({finite_change}) AS points, avg({finite_change}) AS mean_change, max({finite_change}) AS max_change)"""

    change_exprs = (
        f"abs({SMOOTHERS[method].formula('value')} - value) AS {method}"
        for method in methods
    )
    return (
        neighbours_df.selectExpr(
            "_rows_behind",
            "_rows_ahead",
            f"inline(array({', '.join(map(struct_sql, measures))}))",
        )
        .selectExpr(
            "measure", "least(_rows_behind, _rows_ahead) < 2 AS at_edge", *change_exprs
        )
        .groupBy("measure", "at_edge")
        .agg(expr(f"array({', '.join(map(summary_sql, methods))}) AS summaries"))
        .select(inline("summaries"))
        .filter("points > 0")
    )
