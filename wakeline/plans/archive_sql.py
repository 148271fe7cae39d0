"""DuckDB reference queries that reproduce the exact results of the ``archive`` jobs."""

from wakeline.plans.inputs_sql import CLASS_CODE, expand_template

_CLASS_CODES = ("0", "1", "2")
_MODELS = ("forest", "ovr_boost", "shallow_boost", "deep_boost")
_CLASS_LABELS = f"(SELECT vessel_id, {CLASS_CODE} AS class_code FROM archive_labels)"

_VALID_SCORES = """(
    SELECT DISTINCT * FROM archive_scores
    WHERE len(scores) = 3 AND isfinite(scores[1]) AND isfinite(scores[2]) AND isfinite(scores[3])
)"""

_PREDICTIONS = f"""(
    SELECT model, fold, class_code AS truth, list_position(scores, list_max(scores)) - 1 AS pick
    FROM {_VALID_SCORES} JOIN {_CLASS_LABELS} USING (vessel_id) WHERE class_code IS NOT NULL
)"""

# Argmax over the class score columns @_0 to @_2, with a tolerance for floating-point error.
_ARGMAX_CLASS = "CASE WHEN greatest(@_1, @_2) - @_0 <= 1e-12 THEN 0 WHEN @_2 - @_1 <= 1e-12 THEN 1 ELSE 2 END"


def _macro_f1(predictions_sql: str, keys: str) -> str:
    return f"""(
        SELECT {keys}, any_value(vessels) AS vessels, avg(f1) AS macro_f1 FROM (
            SELECT {keys}, count(*) AS vessels, 2 * count(*) FILTER (truth = code AND pick = code)
                / nullif(count(*) FILTER (truth = code) + count(*) FILTER (pick = code), 0) AS f1
            FROM (SELECT *, unnest([0, 1, 2]) AS code FROM {predictions_sql}) GROUP BY {keys}, code
        ) GROUP BY {keys}
    )"""


AVERAGE_FOLD_SCORES = f"""
    SELECT *, ['拖网', '围网', '刺网'][1 + {expand_template(_ARGMAX_CLASS, ("score",))}] AS predicted FROM (
        SELECT model, vessel_id, count(*) AS folds, {expand_template("avg(scores[@ + 1]) AS score_@", _CLASS_CODES)}
        FROM {_VALID_SCORES} ANTI JOIN archive_labels USING (vessel_id) GROUP BY model, vessel_id
    )
"""

MACRO_F1_BY_MODEL = f"""
    SELECT folds.*, pooled.macro_f1 AS overall_macro_f1
    FROM {_macro_f1(_PREDICTIONS, "model, fold")} folds JOIN {_macro_f1(_PREDICTIONS, "model")} pooled USING (model)
"""

GEAR_CONFUSION_REPORT = f"""
    SELECT * EXCLUDE (hits, picked, actual), coalesce(hits / nullif(picked, 0), 0) AS class_precision,
        coalesce(hits / nullif(actual, 0), 0) AS class_recall,
        coalesce(2 * hits / nullif(picked + actual, 0), 0) AS class_f1
    FROM (
        SELECT model, class_code, {expand_template("count(*) FILTER (truth = class_code AND pick = @) AS predicted_@", _CLASS_CODES)},
            count(*) FILTER (truth = class_code AND pick = class_code) AS hits,
            count(*) FILTER (pick = class_code) AS picked, count(*) FILTER (truth = class_code) AS actual
        FROM (SELECT *, unnest([0, 1, 2]) AS class_code FROM {_PREDICTIONS}) GROUP BY model, class_code
    )
"""

_ROUND_PREDICTIONS = f"""(
    SELECT * FROM (
        SELECT fold, class_code AS truth, unnest(picks) AS pick, generate_subscripts(picks, 1)::INT AS round_no
        FROM archive_rounds JOIN {_CLASS_LABELS} USING (vessel_id) WHERE class_code IS NOT NULL
    ) WHERE pick IN (0, 1, 2)
)"""

VALIDATION_CURVE = f"SELECT * FROM {_macro_f1(_ROUND_PREDICTIONS, 'fold, round_no')}"

# Recursively advance from the current best round to the next improvement, until early-stopping patience is exhausted.
BEST_BOOSTING_ROUND = f"""
    WITH RECURSIVE curve AS MATERIALIZED (
        SELECT *, lag(round_no) OVER (PARTITION BY fold ORDER BY round_no) AS previous
        FROM ({VALIDATION_CURVE}) WHERE round_no <= 10000
    ), bests AS (
        SELECT fold, round_no, macro_f1 FROM curve WHERE previous IS NULL
        UNION ALL
        SELECT fold, min(later.round_no), arg_min(later.macro_f1, later.round_no)
        FROM bests JOIN curve later USING (fold)
        WHERE later.round_no > bests.round_no AND later.previous < bests.round_no + 600
            AND later.macro_f1 - bests.macro_f1 > 1e-12
        GROUP BY fold
    )
    SELECT fold, best_round, best_macro_f1,
        coalesce(min(round_no) FILTER (round_no >= best_round + 600), max(round_no)) AS stop_round,
        max(round_no) >= best_round + 600 AS stopped_early
    FROM curve JOIN (SELECT fold, max(round_no) AS best_round, max(macro_f1) AS best_macro_f1 FROM bests GROUP BY fold)
    USING (fold) GROUP BY fold, best_round, best_macro_f1
"""

_PIVOTED_SCORE_COLUMNS = ", ".join(
    expand_template(
        f"avg(scores[@ + 1]) FILTER (model = '{model}') AS {model}_@", _CLASS_CODES
    )
    for model in _MODELS
)

STACK_MODEL_SCORES = f"""
    SELECT vessel_id, class_code, {_PIVOTED_SCORE_COLUMNS}
    FROM {_VALID_SCORES} LEFT JOIN {_CLASS_LABELS} USING (vessel_id) WHERE model IN {_MODELS}
    GROUP BY vessel_id, class_code HAVING count(DISTINCT model) = 4
"""

DISPUTED_GEAR_LABELS = f"""
    SELECT vessel_id, class_code, coalesce(max(votes) FILTER (vote = class_code), 0) AS votes_for,
        first(vote ORDER BY votes DESC, vote) FILTER (vote != class_code) AS rival_code,
        coalesce(max(votes) FILTER (vote != class_code), 0) AS rival_votes, votes_for = 0 AS disputed
    FROM (
        SELECT vessel_id, class_code, vote, count(*)::INT AS votes
        FROM (SELECT *, unnest([{expand_template(_ARGMAX_CLASS, _MODELS)}]) AS vote FROM ({STACK_MODEL_SCORES}))
        WHERE class_code IS NOT NULL
        GROUP BY ALL
    ) GROUP BY vessel_id, class_code
"""
