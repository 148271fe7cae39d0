"""Tests for table schema validation, the shared working directory, and batch table writes."""

from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tests.support import get_data_folder
from wakeline.cli import main
from wakeline.plans import features, reports
from wakeline.sources.folders import glob_paths
from wakeline.sources.tables import (
    SchemaMismatchError,
    publish_table,
    read_published,
    read_table,
    create_small_dataframe,
    stage_table,
    write_table,
)
from wakeline.sources.workspace import (
    CHECKPOINT_DIR,
    new_scratch_path,
    releasing_new_folders,
    get_shared_folder,
)

SCHEMA = "vessel_id bigint, port string"


def test_read_table_rejects_schema_mismatch(spark, tmp_path):
    create_small_dataframe(spark, [("7",)], "vessel_id string").write.parquet(
        f"{tmp_path}/archive_labels.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="vessel_id should be bigint but is string; label should be string but is",
    ):
        read_table(spark, str(tmp_path), "archive_labels")


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(spark.conf.get(CHECKPOINT_DIR))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    stored_df = write_table(
        create_small_dataframe(spark, [(1, "north")], SCHEMA), f"{tmp_path}/ports"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(create_small_dataframe(spark, [], SCHEMA), f"{tmp_path}/ports")
    assert stored_df.collect() == [(1, "north")]


def test_read_published_returns_latest_complete_version(spark, tmp_path):
    for port in ("north", "south"):
        publish_table(create_small_dataframe(spark, [(1, port)], SCHEMA), str(tmp_path))
    (tmp_path / "version=3/try=cut").mkdir(parents=True)
    assert read_published(spark, str(tmp_path)).collect() == [(1, "south")]


def test_staged_files_are_cleaned_up_after_batch(spark):
    with releasing_new_folders(spark):
        (staged_path,) = stage_table(spark.range(1).coalesce(1), "passing").inputFiles()
        assert glob_paths(spark, staged_path)
    assert not glob_paths(spark, staged_path)


def test_cli_writes_job_tables_and_result(spark, tmp_path):
    main(["run", "filter_outlier_reports", get_data_folder("sf0.001"), str(tmp_path)])
    verdicts = pd.read_parquet(tmp_path / "results/filter_outlier_reports")
    for verdict, expected_reports in verdicts.groupby("verdict"):
        stored_reports = pd.read_parquet(tmp_path / f"reports/verdict={verdict}")
        assert sorted(stored_reports["seq"]) == sorted(expected_reports["seq"])
        assert (
            list(stored_reports)
            == read_table(spark, get_data_folder("sf0.001"), "train_reports").columns
        )


def test_labels_are_written_sorted_by_vessel_id(spark, tmp_path):
    reports.vessel_labels(spark, get_data_folder("sf0.01"), str(tmp_path))
    assert pd.read_parquet(tmp_path / "vessel_labels")[
        "vessel_id"
    ].is_monotonic_increasing


def test_pruned_tables_contain_selected_features_in_order(spark, tmp_path):
    decisions = (
        features.prune_features(spark, get_data_folder("sf0.01"), str(tmp_path))
        .orderBy("feature_no")
        .collect()
    )
    features.model_matrices(spark, get_data_folder("sf0.01"), str(tmp_path))
    selected_features = [row.feature for row in decisions if row.verdict == "kept"]
    assert (
        list(pd.read_parquet(tmp_path / "kept_features")["features"][0])
        == selected_features
    )
    tables = [
        pd.read_parquet(tmp_path / name)
        for name in ("pruned_features/split=train", "matrices/split=train")
    ]
    assert [list(table)[2:] for table in tables] == [
        selected_features,
        selected_features,
    ]
    assert (
        len(tables[0]) - len(tables[1])
        == len(pd.read_parquet(tmp_path / "unusable_labels"))
        > 0
    )
