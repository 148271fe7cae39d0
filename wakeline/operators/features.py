"""The 207 features used to train the gear models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from wakeline.columns import COORDINATES, MEASURES, MOTION
from wakeline.functions.speeds import BAND_COUNTS, BAND_SHARES, count_bands, count_stops
from wakeline.operators import profiles
from wakeline.operators.points import RATIOS, with_ratios
from wakeline.operators.steps import DIFFS
from wakeline.operators.summaries import Statistic, statistics, summarise
from wakeline.operators.tracks import Tracks


def _names(profile: Sequence[Statistic]) -> tuple[str, ...]:
    return tuple(statistic.name for statistic in profile)


def _names_by_kind(profile: Sequence[Statistic]) -> tuple[str, ...]:
    kinds = [statistic.kind for statistic in profile]
    return _names(sorted(profile, key=lambda statistic: kinds.index(statistic.kind)))


# (block, feature names) pairs in canonical order. When two features are duplicates, pruning keeps the earlier one.
_CATALOGUE = (
    ("changes", ("implied_speed_max",)),
    ("position", _names_by_kind(profiles.POSITION_PROFILE)),
    ("position", tuple(profiles.BOUNDING_BOX)),
    ("dwelling", ("distinct_stops",)),
    ("motion", _names_by_kind(profiles.MOTION_PROFILE)),
    ("dwelling", ("modal_x", "modal_y", "modal_count", "stop_count")),
    ("motion", ("day_speed_mean", "day_heading_mean")),
    ("dwelling", ("point_count",)),
    ("quantiles", _names(profiles.QUANTILE_PROFILE)),
    ("speed_bands", BAND_COUNTS + BAND_SHARES),
    ("changes", _names(profiles.DELTA_PROFILE)),
    ("ratios", _names(profiles.RATIO_PROFILE)),
    ("crosses", tuple(profiles.crosses())),
)

FEATURE_BLOCKS = {name: block for block, names in _CATALOGUE for name in names}
FEATURES = tuple(FEATURE_BLOCKS)

# Features that can be requested by name but aren't in the default feature table.
OPTIONAL_FEATURES = _names(profiles.EXTRA_MOTION_PROFILE)

# 96 manually selected features, for a narrower feature table.
MANUAL_FEATURES = (
    *_names(
        statistics(
            COORDINATES, "mode min mean ptp std median kurt skew mad mean_mode".split()
        )
    ),
    *_names(statistics(COORDINATES, "p01 p05 p25 p75 p95 p99 iqr".split())),
    *("x_max", "x_max_mode"),
    *_names(
        statistics(
            MOTION, "max mean ptp std median skew mad p25 p75 p95 p99 iqr".split()
        )
    ),
    "heading_mode",
    *("speed_bin1", "speed_bin3", "speed_bin4", "speed_bin5", *BAND_SHARES),
    *_names(statistics(["speed_diff", "heading_diff"], "max min ptp std".split())),
    "heading_diff_mean",
    *_names(statistics(list(RATIOS), "max mean ptp std median".split())),
    *("x_per_y_min", "x_per_y_mode"),
)

_STATISTICS = (
    profiles.POSITION_PROFILE
    + profiles.MOTION_PROFILE
    + profiles.QUANTILE_PROFILE
    + profiles.DELTA_PROFILE
    + profiles.RATIO_PROFILE
    + profiles.EXTRA_MOTION_PROFILE
)


def check_feature_names(names: Sequence[str]) -> None:
    unknown = [name for name in names if name not in FEATURES + OPTIONAL_FEATURES]
    if unknown:
        raise ValueError(f"Unknown features: {', '.join(unknown)}")


def track_features(clean: Tracks, names: Sequence[str] = FEATURES) -> DataFrame:
    """Return one row per track from ``clean_reports``, with its keys, its ``label`` if present, and the named features.

    All features are doubles and default to 0 when they cannot be computed.
    """
    check_feature_names(names)
    label_cols = ["label"] if "opening_label" in clean.short.columns else []
    aggregates = [
        *(min_by("opening_label", "pos").alias(label_col) for label_col in label_cols),
        F.max("implied_speed").alias("implied_speed_max"),
        profiles.count_points(),
        count_stops(),
        *count_bands(),
        *profiles.daytime_averages(),
    ]
    input_cols = [
        *clean.keys,
        *(["opening_label", "pos"] if label_cols else []),
        "ts",
        *MEASURES,
        *DIFFS,
        "implied_speed",
    ]
    points = clean.select(*input_cols).with_long_staged().transform(with_ratios)
    summary = summarise(points, _STATISTICS, aggregates, places=True)
    derived = profiles.with_formulas(
        summary, profiles.BOUNDING_BOX | profiles.SPEED_SHARES | profiles.crosses()
    )
    return derived.selectExpr(
        *clean.keys,
        *label_cols,
        *(f"coalesce(double({name}), 0D) AS {name}" for name in names),
    )


def pack_features(
    df: DataFrame, passthrough_cols: Sequence[str], names: Sequence[str] = FEATURES
) -> DataFrame:
    """Select ``passthrough_cols`` and pack the named features into a ``values`` array, to keep downstream plans narrow."""
    return df.selectExpr(*passthrough_cols, f"array({', '.join(names)}) AS values")


def unpack_features(
    packed: DataFrame, passthrough_cols: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols`` and one column per named feature. The ``values`` array must contain all ``FEATURES``."""
    return packed.selectExpr(
        *passthrough_cols,
        *(f"values[{FEATURES.index(name)}] AS {name}" for name in names),
    )


def unpivot_features(
    df: DataFrame, passthrough_cols: Sequence[str], names: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot features to long format: ``passthrough_cols``, ``feature``, ``feature_no`` and ``feature_value``."""
    name_literals = ", ".join(f"'{name}'" for name in names)
    # Exploding an array column would make Catalyst infer a filter on all features, whose constraints double per alias.
    exploded = df.selectExpr(
        *passthrough_cols, f"posexplode(array({', '.join(names)})) AS (place, value)"
    )
    return exploded.selectExpr(
        *passthrough_cols,
        f"string(array({name_literals})[place]) AS feature",
        "place + 1 AS feature_no",
        "double(value) AS feature_value",
    )
