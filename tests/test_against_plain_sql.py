"""Every job that can be expressed in SQL matches its single-node reference query."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql, get_data_dir, run_jobs_concurrently
from tests.records import generate_edge_case_tables, write_tables
from wardline.jobs import BATCH_JOBS
from wardline.plain_sql import SqlStatements
from wardline.plans.silver import silver_layer_build

STATEMENTS = SqlStatements()
JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in BATCH_JOBS.items() if name in STATEMENTS
}

# Reports that return a fixed number of rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "silver_layer_build": 7,
    "item_match_audit": 10,
    "comorbidity_rule_audit": 6,
    "silver_reconciliation": 3,
    "reference_integrity": 9,
    "bronze_column_profile": 44,
    "marker_discrimination": 7,
    "threshold_sweep": 24,
    "study_cohort_extract": 7,
}


@pytest.fixture(scope="module", params=["awkward", "stored", "sf0.01"])
def folder(request, spark, awkward_folder, tmp_path_factory):
    """Return the input directory. With 'stored', jobs read materialized tables instead of recomputing them."""
    if request.param == "stored":
        data_dir = write_tables(
            tmp_path_factory.mktemp("store"), generate_edge_case_tables(seed=2)
        )
        silver_layer_build(spark, data_dir, data_dir)
        return data_dir
    return awkward_folder if request.param == "awkward" else get_data_dir(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_jobs_concurrently(JOBS_WITH_REFERENCE_SQL, spark, folder)


@pytest.fixture(scope="module")
def results_of_nothing(spark, empty_folder):
    return run_jobs_concurrently(BATCH_JOBS, spark, empty_folder)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, folder, name):
    assert_matches_sql(results[name].result(), STATEMENTS.standalone(name), folder)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_on_empty_tables(results_of_nothing, name):
    assert results_of_nothing[name].result().count() == FIXED_ROW_COUNTS.get(name, 0)
