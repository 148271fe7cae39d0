"""Tests for jobs that read folders of CSV files. All input files, valid or malformed, are synthetic."""

import os
import random
import uuid
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest

from tests.support import read_csv_lines
from wakeline.cli import main
from wakeline.functions.gear import GEAR_LABELS
from wakeline.models import reporting
from wakeline.streaming import ingest
from wakeline.streaming.ingest import FolderIngest

VALID_LINE = "1,10,20,0,90,0229 12:00:00,拖网"

MALFORMED_LINES = [
    "id,x,y,speed,heading,time,label",
    "1,10,20",
    f"{VALID_LINE},extra",
    f"{VALID_LINE}\r{VALID_LINE}",
    ",10,20,0,90,,",
    "1.0,10,20,0,90,,",
    "9223372036854775808,10,20,0,90,,",
    "1, 10,20,0,90,,",
    '1,"10",20,0,90,,',
    "1,10,20,3d,90,,",
    "1,10,20,Infinity,90,,",
    "1,1e999,20,0,90,,",
    " ",
]

FILES = {
    "train/1.csv": f"\ufeffany header\r\n{VALID_LINE}\r\n\r\n"
    + "\n".join(MALFORMED_LINES)
    + "\n-2,-.5,1e3,NaN,,, 围网 ",
    "train/1 副本+%.csv": f"\n{VALID_LINE}\n{VALID_LINE}\n",
    "train/headless.csv": f"{VALID_LINE}\n",
    "train/empty.csv": "",
    "train/1.CSV": f"header\n{VALID_LINE}\n",
    "test/1.csv": f"header\n{VALID_LINE}\n3,10,20,13,90,soon\n",
}


def write_input_files(root, files):
    for folder in ("train", "test"):
        (root / folder).mkdir(exist_ok=True)
    for name, text in files.items():
        (root / name).write_bytes(text.encode())
    return str(root / "train"), str(root / "test")


def test_watch_polls_for_new_files_at_each_interval(spark, tmp_path, monkeypatch):
    sleep_calls = []

    def fake_sleep(seconds):
        sleep_calls.append(seconds)
        if len(sleep_calls) == 2:
            raise RuntimeError("made-up stop")
        write_input_files(tmp_path, {"train/late.csv": f"header\n{VALID_LINE}"})

    monkeypatch.setattr(ingest, "time", SimpleNamespace(sleep=fake_sleep))
    job = FolderIngest(spark, f"{tmp_path}/out")
    with pytest.raises(RuntimeError, match="made-up stop"):
        job.watch(*write_input_files(tmp_path, {}), "2 minutes")
    assert (sleep_calls, job.points.read().count()) == ([120, 120], 1)


def make_vessel_csv(vessel_id, labelled):
    """Build the CSV text for a track whose gear class can be predicted from its speed."""
    rng = random.Random(vessel_id)
    code = vessel_id % 3
    lines = [
        f"{vessel_id},{6e6 + rng.random()},{5e6 + rng.random()},{1 + 3.5 * code + rng.random()},90,0301 {hour:02d}:00:00"
        for hour in range(24)
    ]
    return "\n".join(
        [
            "header",
            *(f"{line},{GEAR_LABELS[code]}" if labelled else line for line in lines),
        ]
    )


def test_classify_resumes_after_failure_and_saved_models_reproduce_result(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("made-up stop")

    files = {
        f"train/{vessel_id}.csv": make_vessel_csv(vessel_id, labelled=True)
        for vessel_id in range(45)
    }
    files |= {
        f"test/{vessel_id}.csv": make_vessel_csv(vessel_id, labelled=False)
        for vessel_id in range(42, 51)
    }
    files |= {
        "test/racer.csv": "header\n99,1,1,13,0,",
        "train/unknown.csv": "header\n98,1,1,1,0,,钓具",
    }
    folders = write_input_files(tmp_path, files)
    expected = sorted(
        f"{vessel_id},{GEAR_LABELS[vessel_id % 3]}" for vessel_id in range(42, 51)
    )

    classify_args = [
        "classify",
        *folders,
        f"{tmp_path}/result",
        "--output",
        f"{tmp_path}/first",
        "--round-limit",
        "2",
    ]
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(reporting, "fit_folds", simulate_failure)
        main(classify_args)
    main(classify_args)
    assert read_csv_lines(tmp_path / "result") == expected
    assert pd.read_parquet(tmp_path / "first/metrics/ovr_boost")[
        "overall_macro_f1"
    ].min() == pytest.approx(1, abs=0.1)
    scores = pd.read_parquet(tmp_path / "first/scores/ovr_boost")
    assert (len(scores), scores["fold"].count()) == (55, 45)

    main(
        ["score", f"{tmp_path}/first/models/ovr_boost", *folders, f"{tmp_path}/second"]
    )
    assert read_csv_lines(tmp_path / "second/split=test") == expected
    assert len(read_csv_lines(tmp_path / "second/split=train")) == 46
