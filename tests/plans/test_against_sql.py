"""Check that every job with a DuckDB reference query returns the same columns and rows as that query."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from cardhouse.jobs import discover_jobs
from cardhouse.operators.timeline import ROWS_PER_SLICE_CONF
from cardhouse.runtime.scratch import materialize
from tests.support.rows import assert_matches_sql, write_tables
from tests.support.settings import LARGE_INPUT_CONF, changed_settings

JOBS = discover_jobs()
STATEMENTS = {
    name: statement
    for package in ("analytics", "fraud", "history", "loading", "quality")
    for name in JOBS
    if (
        statement := getattr(
            importlib.import_module(f"cardhouse.plans.{package}.sql"),
            name.upper(),
            None,
        )
    )
}
SLICED_BY_TIME = (
    "amount_probe_runs",
    "amount_probe_sweep",
    "card_velocity",
    "city_counts_around",
    "city_hop_pairs",
    "multi_city_precheck",
    "multi_city_sweep",
    "rule_overlap",
)


def submit_selected_jobs(request, input_dir, settings):
    """Run the jobs for the selected tests that use the requesting fixture.

    Jobs run concurrently because a single job leaves most cores idle. Returns the input directory and
    each job's future, so that a failure is raised in that job's own test.
    """
    spark = request.getfixturevalue("spark")
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with changed_settings(spark, settings), ThreadPoolExecutor(max_workers=5) as pool:
        return input_dir, {
            name: pool.submit(
                lambda job: materialize(job(spark, input_dir)), JOBS[name]
            )
            for name in names
        }


@pytest.fixture(scope="module")
def sample_runs(request, data_dir):
    return submit_selected_jobs(request, str(data_dir / "sf0.01"), {})


@pytest.fixture(scope="module")
def awkward_runs(request, awkward):
    return submit_selected_jobs(request, awkward, LARGE_INPUT_CONF)


@pytest.fixture(scope="module")
def overlapping_runs(request, data_dir):
    return submit_selected_jobs(
        request,
        str(data_dir / "sf0.001"),
        LARGE_INPUT_CONF | {ROWS_PER_SLICE_CONF: "25"},
    )


@pytest.fixture(scope="module")
def empty_runs(request, tmp_path_factory):
    return submit_selected_jobs(
        request, write_tables(tmp_path_factory.mktemp("empty"), {}), {}
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(sample_runs, name):
    input_dir, futures = sample_runs
    assert_matches_sql(futures[name].result(), input_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_large_input_conf(awkward_runs, name):
    input_dir, futures = awkward_runs
    assert_matches_sql(futures[name].result(), input_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", SLICED_BY_TIME)
def test_matches_sql_with_overlapping_time_slices(overlapping_runs, name):
    input_dir, futures = overlapping_runs
    assert_matches_sql(futures[name].result(), input_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(empty_runs, name):
    input_dir, futures = empty_runs
    if name in STATEMENTS:
        assert_matches_sql(futures[name].result(), input_dir, STATEMENTS[name])
    else:
        assert futures[name].result().isEmpty()
