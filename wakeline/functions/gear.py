"""Labels, class codes and score columns for the three fishing gear types."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, when

from wakeline.functions.numbers import argmax_with_tolerance

# Gear labels ordered by class code: trawl, purse seine, gillnet.
GEAR_LABELS = ("拖网", "围网", "刺网")

CLASSES = tuple(range(len(GEAR_LABELS)))
SCORES = tuple(f"score_{code}" for code in CLASSES)


def class_code(label: Column) -> Column:
    """Map a gear label to its class code, or null if there is no exact match."""
    return coalesce(
        *(
            when(label == known_label, code)
            for code, known_label in enumerate(GEAR_LABELS)
        )
    )


def gear_label(code: Column) -> Column:
    """Map a class code to its gear label."""
    return get(lit(list(GEAR_LABELS)), code)


def predicted_class(tolerance: float = 0.0) -> Column:
    """Return the argmax of ``score_0`` to ``score_2``, breaking ties by lowest class code."""
    return argmax_with_tolerance([col(score) for score in SCORES], tolerance)


def score_columns(scores: Column) -> list[Column]:
    """Unpack an array of class scores into the columns ``score_0`` to ``score_2``."""
    return [get(scores, code).alias(name) for code, name in enumerate(SCORES)]
