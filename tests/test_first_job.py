"""Tests that jobs also work in a fresh Spark application, where Catalyst expression IDs start at 0."""

import pytest

from tests.support import evaluate_in_fresh_processes


@pytest.mark.slow
def test_geospatial_jobs_run_as_first_job_in_default_session(tiny_data_dir):
    job_names = ["timetable_edges", "weekday_schedule", "request_validation"]
    jobs = (f"import_module('stopwise.jobs').JOBS[{name!r}]" for name in job_names)
    assert all(
        evaluate_in_fresh_processes(
            *(f"{job}(spark, {tiny_data_dir!r}).count()" for job in jobs)
        )
    )
