"""Check that every job with a SQL definition returns the same result as that definition."""

import pytest

from cabstand.definitions import load_sql_definition
from cabstand.jobs import all_jobs
from tests.support import assert_matches_definition

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if load_sql_definition(job)
}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, request, name, tables):
    assert_matches_definition(
        JOBS_WITH_SQL[name], spark, request.getfixturevalue(tables)
    )
