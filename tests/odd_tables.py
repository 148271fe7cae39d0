"""Small synthetic input tables for testing edge cases."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.support import INF, NAN, START_TIME
from wakeline.functions.gear import GEAR_LABELS
from wakeline.operators.scores import BASE_MODELS
from wakeline.sources.tables import SCHEMAS, create_small_dataframe

_EDGE_CASE_NUMBERS = (None, NAN, INF, -INF, 0.0, -0.0, -1.0, 13.0, 15.0)
_EDGE_CASE_TIMES = (
    None,
    "",
    "0230 10:00:00",
    "0229 24:00:00",
    "0229 10:00",
    " 0229 10:00:00",
    "0101 00:00:00",
)
_EDGE_CASE_LABELS = (None, "", "拖网 ", "圍網")
_TRACK_LENGTHS = (1, 1, 2, 3, 4, 5, 6, 10, 11, 12, 13, 14, 25, 40, 40, 60, 1400)


def _reports(rng: random.Random, first_vessel_id: int) -> list[tuple]:
    def maybe_corrupt(value, edge_cases, probability=0.06):
        return rng.choice(edge_cases) if rng.random() < probability else value

    rows = []
    for vessel_id, length in enumerate(_TRACK_LENGTHS, first_vessel_id):
        x, y, time = (
            rng.choice((-2500.5, 6.1e6, 1.25e7)),
            rng.choice((4.4e6, 5.2e6, 7e6)),
            START_TIME,
        )
        for _ in range(length):
            x, y = (value + rng.choice((0, 0, 0, -250.25, 500.5)) for value in (x, y))
            time += timedelta(
                seconds=rng.choice((600, 600, 600, 0, -600, 21_600, 21_601))
                // (1 + length // 100)
            )
            measurements = (
                x,
                y,
                rng.choice((0.0, 0.0, 1.0, 2.0, 3.5, 6.0, 8.0, 12.5)),
                float(rng.randrange(360)),
            )
            time_str = maybe_corrupt(f"{time:%m%d %H:%M:%S}", _EDGE_CASE_TIMES)
            label = maybe_corrupt(GEAR_LABELS[vessel_id % 3], _EDGE_CASE_LABELS)
            rows.append(
                (
                    vessel_id,
                    *(
                        maybe_corrupt(value, _EDGE_CASE_NUMBERS)
                        for value in measurements
                    ),
                    time_str,
                    label,
                )
            )
    rows += [(100, None, NAN, None, INF, None, None)] * 7
    rows += [(101, None, None, 0.0, None, None, GEAR_LABELS[0])] * 7
    rows += [
        (2**63 - 1, 6100000.1, 5200000.1, 0.1, 0.1, "0229 05:00:00", GEAR_LABELS[1])
    ] * 30
    return [(row_index * 10**12 - 10**14, *row) for row_index, row in enumerate(rows)]


def _generate_archive_tables(rng: random.Random) -> dict[str, list[tuple]]:
    invalid_scores = (
        None,
        [],
        [0.5, 0.5],
        [0.1, None, 0.2],
        [NAN, 0.1, 0.2],
        [INF, 0.0, 0.0],
        [0.1, 0.2, 0.3, 0.4],
    )
    scores = [
        (
            vessel_id,
            model,
            fold,
            (
                rng.choice(invalid_scores)
                if rng.random() < 0.1
                else rng.choices((0.1, 0.2, 0.7), k=3)
            ),
        )
        for vessel_id in range(60)
        for model in (*BASE_MODELS, "Forest", "")
        for fold in (range(5) if vessel_id >= 40 else [rng.randrange(5)])
    ]
    round_logs = [
        rng.choices((0, 1, 2, 3, -1, None), k=rng.choice((0, 5, 700, 1300)))
        for _ in range(44)
    ] + [None]
    return {
        "archive_labels": [
            (vessel_id, rng.choice(GEAR_LABELS * 5 + _EDGE_CASE_LABELS))
            for vessel_id in range(40)
        ],
        "archive_scores": scores + scores[::7],
        "archive_rounds": [
            (vessel_id, vessel_id % 7, log) for vessel_id, log in enumerate(round_logs)
        ],
    }


def write_tables(
    spark: SparkSession, folder: Path, tables: dict[str, list[tuple]]
) -> str:
    """Write each named input table to Parquet and return the folder path."""
    for name, rows in tables.items():
        pq.write_table(
            create_small_dataframe(spark, rows, SCHEMAS[name]).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_tables(spark: SparkSession, folder: Path) -> str:
    """Write the report and archive tables with their rows in random order."""
    rng = random.Random(7)
    tables = {
        "train_reports": _reports(rng, -3),
        "test_reports": [row[:-1] for row in _reports(rng, 9)],
    }
    tables |= _generate_archive_tables(rng)
    return write_tables(
        spark,
        folder,
        {name: rng.sample(rows, len(rows)) for name, rows in tables.items()},
    )
