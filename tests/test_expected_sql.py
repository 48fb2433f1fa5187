"""Every job with an expected-result SQL statement returns exactly what the SQL returns,
on the sf0.01 tables and on the odd tables (NULLs, repeated rows, repeated keys)."""

import os

import pytest

from compare import compare, duck
from feedlens.plans import jobs
from feedlens.plans.expected_sql import EXPECTED_SQL


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql(spark, sf_dir, name):
    ok, msg = compare(getattr(jobs, name)(spark, sf_dir), duck(sf_dir), EXPECTED_SQL[name])
    assert ok, msg


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql_on_odd_tables(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd tables")
    ok, msg = compare(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), EXPECTED_SQL[name])
    assert ok, msg
