"""Incremental jobs that read a track store and, after each compaction, recompute only what new reports affect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wakeline.columns import LABELLED_TRACK_KEY, TEST, VESSEL_SPLIT_KEY
from wakeline.models.matrix import Matrix, prune_packed
from wakeline.models.progress import TrainingSession
from wakeline.models.recipe import Recipe
from wakeline.models.reporting import MAIN_MODEL, TRACK_SCORE_COLUMNS, publish_boosting
from wakeline.operators.features import FEATURES, pack_features, track_features
from wakeline.sources.fingerprints import fingerprint
from wakeline.sources.results import check_replaceable, write_predictions
from wakeline.sources.tables import publish_table, read_if_current
from wakeline.sources.track_store import TrackStore
from wakeline.sources.workspace import cut_lineage, releasing_new_folders

# The store is append-only, so the report count identifies the version of a track.
_TRACK_STATE_COLUMNS = [*VESSEL_SPLIT_KEY, "reports"]


def compute_store_features(
    store: TrackStore, output: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Return each cleaned track in the store with its ``label`` and its features packed into ``values``.

    Uses the recipe's features, or all features if it lists none, and saves them to ``<output>/features``. As long as
    the store, cleaning rules and feature list are the same, later calls clean and compute features only for new or
    updated tracks, which are detected from the catalogue.
    """
    spark = store.spark
    path = f"{output}/features"
    feature_names = recipe.features or FEATURES
    input_fingerprint = fingerprint(store.identity(), recipe.cleaning, feature_names)
    states_df = store.catalogue().select(_TRACK_STATE_COLUMNS)
    published_df = read_if_current(spark, path, input_fingerprint)
    changed_df = (
        states_df
        if published_df is None
        else cut_lineage(
            states_df.join(published_df, _TRACK_STATE_COLUMNS, "left_anti")
        )
    )
    if published_df is None or not changed_df.isEmpty():
        with releasing_new_folders(spark):
            features_df = track_features(
                store.clean(
                    recipe.cleaning, only=None if published_df is None else changed_df
                ),
                feature_names,
            )
            # Keep a row for tracks with no usable reports; otherwise every call would treat them as new.
            merged_df = changed_df.join(
                pack_features(features_df, LABELLED_TRACK_KEY, feature_names),
                list(VESSEL_SPLIT_KEY),
                "left",
            )
            merged_df = (
                merged_df
                if published_df is None
                else merged_df.unionByName(
                    published_df.join(states_df, _TRACK_STATE_COLUMNS, "left_semi")
                )
            )
            published_df = publish_table(merged_df, path, inputs=input_fingerprint)
    return published_df.filter("values IS NOT NULL").select(
        *LABELLED_TRACK_KEY, "values"
    )


def classify_store(
    store: TrackStore,
    result: str,
    output: str,
    recipe: Recipe = Recipe(),
    training_session: TrainingSession | None = None,
) -> DataFrame:
    """Compute and prune a store's features, cross-validate, and write each test vessel's predicted gear to ``result``.

    Returns scores for all tracks: out-of-fold for those with a known gear, averaged across folds for the rest.
    Run it with the same ``output`` after every compaction. It computes features only for tracks with new reports and
    retrains only if the training inputs have changed, so a day of unlabelled reports usually just needs scoring.
    """
    check_replaceable(store.spark, result)
    packed_df = compute_store_features(store, output, recipe)
    packed_df, feature_names = (
        (packed_df, recipe.features) if recipe.features else prune_packed(packed_df)
    )
    scores_df = publish_boosting(
        Matrix.of(packed_df, feature_names),
        recipe,
        MAIN_MODEL,
        output,
        training_session,
    )
    write_predictions(scores_df.filter(col("split") == TEST), result)
    return scores_df.select(*TRACK_SCORE_COLUMNS)
