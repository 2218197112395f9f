"""Test each job that has a reference SQL query against that query on sample, edge-case and empty inputs."""

from importlib import import_module

import pytest

from tallyfold.cli import get_all_jobs
from tests.support import assert_matches_sql

DOMAINS = ("epidemic", "housing", "staff", "prices", "classifiers", "solvers", "agents")
SQL_BY_JOB = {
    name.lower(): sql
    for domain in DOMAINS
    for name, sql in vars(import_module(f"tallyfold.plans.{domain}.sql")).items()
}
parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(job, SQL_BY_JOB[name], id=name)
        for name, job in get_all_jobs().items()
        if name in SQL_BY_JOB
    ],
)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


@parametrize_jobs
@pytest.mark.usefixtures("large_table_plans", "daylight_saving_zone")
def test_matches_sql_on_edge_cases_with_large_table_plans(spark, awkward_dir, job, sql):
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)


@parametrize_jobs
def test_matches_sql_on_empty_input(spark, empty_dir, job, sql):
    assert_matches_sql(job(spark, empty_dir), sql, empty_dir)
