"""Check that corpus jobs with a SQL definition match the result of running that SQL in DuckDB."""

import duckdb
import pytest

from cabstand.definitions import load_sql_definition
from cabstand.llm import queries
from tests.support import assert_same_table


@pytest.mark.parametrize("job", [queries.exact_copies, queries.near_copies])
def test_job_matches_sql_definition(spark, small_dir, job):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
    assert_same_table(
        job(spark, small_dir).toArrow(),
        connection.sql(load_sql_definition(job)).to_arrow_table(),
    )
