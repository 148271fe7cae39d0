"""Tests that every job with an exact result matches its reference SQL query."""

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    get_data_folder,
    run_sql,
    create_isolated_session,
)
from wakeline.cli import TABLE_JOBS
from wakeline.plans import (
    archive_sql,
    cleaning_sql,
    features_sql,
    fleet_sql,
    profiles_sql,
    reports_sql,
)
from wakeline.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS

REFERENCE_SQL = {
    name.lower(): statement
    for module in (
        reports_sql,
        cleaning_sql,
        profiles_sql,
        features_sql,
        fleet_sql,
        archive_sql,
    )
    for name, statement in vars(module).items()
    if name.isupper() and name.lower() in TABLE_JOBS
}

# One job per strategy for handling long tracks and large lookup tables.
SIZE_SENSITIVE_JOBS = (
    "position_codes center_on_median smooth_cubic thin_until_limit report_interval_profile trimmed_profile "
    "voyage_profile vessel_features gear_by_area"
).split()

LIMITS = {"usual_limits": {}, "tiny_limits": {MAX_GROUP_ROWS: 6, MAX_BROADCAST_ROWS: 5}}

CASES = [
    *((job, "odd_rows", "tiny_limits") for job in SIZE_SENSITIVE_JOBS),
    *(
        (job, dataset, "usual_limits")
        for job in REFERENCE_SQL
        for dataset in ("sample_fleet", "odd_rows")
    ),
]


@pytest.fixture(scope="module")
def results(request, spark, background, tmp_path_factory):
    """Submit the selected cases in the background. Each future returns the job output and the reference SQL output."""
    edge_case_folder = write_edge_case_tables(spark, tmp_path_factory.mktemp("odd"))
    folders = {"sample_fleet": get_data_folder("sf0.01"), "odd_rows": edge_case_folder}

    def run_case(job, dataset, limits):
        session = create_isolated_session(spark, LIMITS[limits])
        return TABLE_JOBS[job](session, folders[dataset]).toArrow(), run_sql(
            folders[dataset], REFERENCE_SQL[job]
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    return {case: background.submit(run_case, *case) for case in selected_cases}


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(results, case):
    actual, expected = results[case].result()
    assert expected.num_rows
    assert_same_rows(actual, expected)
