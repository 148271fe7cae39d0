"""DuckDB SQL equivalents of the ``features`` jobs."""

from wakeline.plans import profiles_sql as family
from wakeline.plans.cleaning_sql import cleaned
from wakeline.plans.inputs_sql import CLASS_CODE, MEASURES, POINTS, expand_template

_FEATURE_ORDER = (
    "implied_speed_max",
    *(f"{axis}_{stat}" for stat in family.FULL_STATS for axis in "xy"),
    *"x_max_x_min y_max_y_min y_max_x_min x_max_y_min slope area distinct_stops".split(),
    *(
        f"{measure}_{stat}"
        for stat in family.MOTION_STATS
        for measure in ("speed", "heading")
    ),
    *"modal_x modal_y modal_count stop_count day_speed_mean day_heading_mean point_count".split(),
    *(f"{measure}_{stat}" for measure in MEASURES for stat in family.QUANTILE_STATS),
    *(f"speed_{stat}{band}" for stat in ("bin", "binr") for band in range(1, 6)),
    *(
        f"{measure}_{stat}"
        for measure in family.DIFFS + family.RATIOS
        for stat in family.BASIC_STATS
    ),
    *(
        name
        for a, b in family.CROSS_FEATURE_PAIRS
        for name in (f"{b}__minus__{a}", f"{a}__plus__{b}", f"{a}__times__{b}")
    ),
    *"speed_std speed_median heading_std heading_median".split(),
)

_SUMMARY = family.join_summaries(
    "(SELECT DISTINCT split, vessel_id, opening_label AS label FROM points)",
    family.aggregate_stats("points", ("implied_speed",), ("max",)),
    family.aggregate_stats(
        "points", ("x", "y"), family.FULL_STATS + family.QUANTILE_STATS
    ),
    family.aggregate_stats(
        "points", ("speed", "heading"), family.EXTENDED_STATS + family.QUANTILE_STATS
    ),
    family.aggregate_stats(
        "points", family.DIFFS, family.BASIC_STATS, missing_mode="-1"
    ),
    family.ratios("points"),
    family.aggregate_totals("points"),
    family.aggregate_modal_position("points"),
)

# Cross feature names encode their operator, so string replacement turns them into SQL expressions.
_ZERO_FILLED_FEATURES = expand_template("coalesce(@, 0)::DOUBLE", _FEATURE_ORDER)
_FEATURE_EXPRESSIONS = (
    _ZERO_FILLED_FEATURES.replace("__minus__", " - ")
    .replace("__plus__", " + ")
    .replace("__times__", " * ")
)

# The 207 standard features, followed by four optional ones.
_ALL_FEATURES = f"""(
    WITH points AS MATERIALIZED {cleaned(POINTS)}
    SELECT split, vessel_id, unnest({list(_FEATURE_ORDER)}) AS feature, unnest(range(1, {len(_FEATURE_ORDER) + 1}))::INT AS feature_no,
        label, unnest([{_FEATURE_EXPRESSIONS}]) AS feature_value
    FROM {_SUMMARY}
)"""

VESSEL_FEATURES = f"SELECT * FROM {_ALL_FEATURES} WHERE feature_no <= 207"

_HAND_PICKED_PATTERNS = (
    "[xy]_(iqr|kurt|mad|mean|mean_mode|median|min|mode|p01|p05|p25|p75|p95|p99|ptp|skew|std)",
    "(speed|heading)_(iqr|mad|max|mean|median|p25|p75|p95|p99|ptp|skew|std)",
    "(speed|heading)_diff_(max|min|ptp|std)",
    "(x_per_y|speed_per_x|speed_per_y)_(max|mean|median|ptp|std)",
    "x_max|x_max_mode|heading_mode|heading_diff_mean|x_per_y_min|x_per_y_mode|speed_bin[1345]|speed_binr[1-5]",
)

HAND_PICKED_FEATURES = f"""
    SELECT * EXCLUDE (feature_no) FROM {_ALL_FEATURES} WHERE regexp_full_match(feature, '{"|".join(_HAND_PICKED_PATTERNS)}')
"""

# Mean-centre and L2-normalise each feature vector so that correlation reduces to a dot product.
_CORRELATION_CTES = f"""
    cells AS MATERIALIZED ({VESSEL_FEATURES}),
    vectors AS MATERIALIZED (
        SELECT feature, feature_no, varies,
            CASE WHEN varies THEN list_transform(vs, lambda v: (v - mean) / norm) END AS unit
        FROM (
            SELECT feature, feature_no, min(feature_value) < max(feature_value) AS varies, favg(feature_value) AS mean,
                sqrt(var_pop(feature_value) * count(*)) AS norm, list(feature_value ORDER BY split, vessel_id) AS vs
            FROM cells GROUP BY feature, feature_no
        )
    ),
    pairs AS MATERIALIZED (
        SELECT a.feature AS feature_a, b.feature AS feature_b, list_dot_product(a.unit, b.unit) AS correlation
        FROM vectors a JOIN vectors b ON a.feature_no < b.feature_no
    )
"""

FEATURE_CORRELATIONS = f"WITH {_CORRELATION_CTES} SELECT * FROM pairs"

_PRUNING_CTES = f"""
    {_CORRELATION_CTES},
    candidates AS MATERIALIZED (
        SELECT feature, feature_no, varies,
            (SELECT coalesce(list(feature_a), []) FROM pairs WHERE feature_b = feature AND correlation >= 1 - 1e-10)
                AS twins
        FROM vectors
    ),
    walk AS (
        SELECT 0 AS feature_no, []::VARCHAR[] AS kept
        UNION ALL
        SELECT c.feature_no, IF(varies AND NOT list_has_any(kept, twins), list_append(kept, feature), kept)
        FROM walk JOIN candidates c ON c.feature_no = walk.feature_no + 1
    ),
    verdicts AS (
        SELECT feature, feature_no,
            IF(varies, IF(list_contains(kept, feature), 'kept', 'duplicate'), 'constant') AS verdict,
            list_filter(kept, lambda name: list_contains(twins, name))[1] AS duplicate_of,
            (len(kept) - 1)::INT AS column_no
        FROM candidates JOIN walk USING (feature_no)
    )
"""

PRUNE_FEATURES = (
    f"WITH RECURSIVE {_PRUNING_CTES} SELECT * EXCLUDE (column_no) FROM verdicts"
)

MODEL_MATRICES = f"""
    WITH RECURSIVE {_PRUNING_CTES}
    SELECT split, vessel_id, feature, column_no, {CLASS_CODE} AS class_code, feature_value
    FROM cells JOIN verdicts USING (feature) WHERE verdict = 'kept' AND (split = 'test' OR class_code IS NOT NULL)
"""

FEATURE_GEAR_CONTRAST = f"""
    SELECT feature, {expand_template("favg(feature_value) FILTER (class_code = @) AS mean_@", tuple("012"))},
        CASE WHEN min(feature_value) < max(feature_value)
            THEN var_pop(class_mean) / var_pop(feature_value) END AS separation
    FROM (
        SELECT *, {CLASS_CODE} AS class_code, avg(feature_value) OVER (PARTITION BY feature, class_code) AS class_mean
        FROM ({VESSEL_FEATURES}) WHERE class_code IS NOT NULL
    ) GROUP BY feature
"""

FEATURE_SPLIT_SHIFT = f"""
    SELECT feature, {expand_template("favg(feature_value) FILTER (split = '@') AS @_mean", ("train", "test"))},
        {expand_template("stddev_samp(feature_value) FILTER (split = '@') AS @_std", ("train", "test"))},
        CASE WHEN min(feature_value) < max(feature_value)
            THEN (test_mean - train_mean) / stddev_samp(feature_value) END AS shift
    FROM ({VESSEL_FEATURES}) GROUP BY feature
"""
