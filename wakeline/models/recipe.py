"""Training configuration: track cleaning rules, feature selection and boosting hyperparameters."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

from wakeline.operators.cleaning import CleaningRules
from wakeline.operators.features import check_feature_names
from wakeline.operators.thinning import Thinning
from wakeline.sources.tables import (
    publish_table,
    read_published,
    create_small_dataframe,
)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for tree growth and early stopping.

    Each tree samples ``row_share`` of the tracks and ``feature_share`` of the features, which are discretised into
    ``bin_count`` quantile bins. A split must reduce the variance of its node's Newton steps by ``min_split_gain``
    divided by the total track count, so trees stop growing at convergence. If ``balanced``, a class and the rest get
    equal total weight. If ``normalised``, the three scores are scaled to sum to 1. Boosting stops once the held-out
    ``goal`` metric hasn't improved for ``patience`` rounds.
    """

    max_depth: int
    learning_rate: float
    round_limit: int
    patience: int
    row_share: float = 1.0
    feature_share: float = 1.0
    bin_count: int = 64
    min_leaf_tracks: int = 10
    min_split_gain: float = 0.1
    balanced: bool = False
    normalised: bool = False
    goal: str = "macro_f1"
    seed: int = 2019

    def __post_init__(self) -> None:
        if min(self.round_limit, self.patience) < 1 or self.goal not in (
            "macro_f1",
            "log_loss",
        ):
            raise ValueError(
                "Boosting needs a positive round limit and patience, and macro_f1 or log_loss as goal"
            )

    @property
    def tree_settings(self) -> dict[str, object]:
        """All that a round's trees depend on. The other settings decide only which rounds are used, and how."""
        excluded = ("round_limit", "patience", "goal", "normalised")
        return {
            name: value for name, value in asdict(self).items() if name not in excluded
        }


ONE_VS_REST = BoostingSettings(
    max_depth=5,
    learning_rate=0.09,
    round_limit=10_000,
    patience=600,
    feature_share=0.5,
    balanced=True,
)
SHALLOW = BoostingSettings(
    max_depth=5,
    learning_rate=0.1,
    round_limit=2000,
    patience=200,
    normalised=True,
    goal="log_loss",
)
DEEP = BoostingSettings(
    max_depth=7,
    learning_rate=0.1,
    round_limit=1000,
    patience=200,
    row_share=0.8,
    feature_share=0.36,
    normalised=True,
    seed=2020,
)


@dataclass(frozen=True)
class Recipe:
    """A training configuration. If ``features`` is not set, all features left after pruning are used."""

    cleaning: CleaningRules = CleaningRules()
    features: tuple[str, ...] | None = None
    boosting: BoostingSettings = ONE_VS_REST

    def __post_init__(self) -> None:
        check_feature_names(self.features or ())

    def with_boosting(self, **settings: object) -> "Recipe":
        """Return a copy with the given boosting settings overridden. ``None`` values are ignored."""
        overrides = {
            name: value for name, value in settings.items() if value is not None
        }
        return replace(self, boosting=replace(self.boosting, **overrides))

    def with_smoother(self, smoother: str) -> "Recipe":
        return replace(self, cleaning=replace(self.cleaning, smoother=smoother))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Recipe":
        config = json.loads(text)
        cleaning = CleaningRules(
            **config["cleaning"]
            | {"thinning": Thinning(**config["cleaning"]["thinning"])}
        )
        return cls(
            cleaning,
            config["features"] and tuple(config["features"]),
            BoostingSettings(**config["boosting"]),
        )


def save_recipe(spark: SparkSession, recipe: Recipe, path: str) -> None:
    publish_table(
        create_small_dataframe(spark, [(recipe.to_json(),)], "recipe string"), path
    )


def load_recipe(spark: SparkSession, path: str) -> Recipe:
    """Load the best recipe saved by a search, or the recipe saved with a set of models."""
    return Recipe.from_json(read_published(spark, path).select("recipe").first()[0])
