"""Each job compared with an independently written DuckDB statement of its result."""

import pytest

from formgraph.plans import duckdb_sql, jobs
from tests.helpers import assert_same, duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", sorted(duckdb_sql.STATEMENTS))
def test_job_matches_duckdb(spark, sf001, name):
    result = getattr(jobs, name)(spark, sf001)
    assert_same(spark_rows(result), duck_rows(duck(sf001), duckdb_sql.STATEMENTS[name]), name)


@pytest.mark.parametrize("name", sorted(duckdb_sql.STATEMENTS))
def test_job_matches_duckdb_on_odd_tables(spark, odd_dir, name):
    """The odd tables carry nulls, repeated rows and repeated keys."""
    result = getattr(jobs, name)(spark, odd_dir)
    assert_same(spark_rows(result), duck_rows(duck(odd_dir), duckdb_sql.STATEMENTS[name]), name)


def test_result_metadata_matches_duckdb(spark, sf001):
    result = jobs.result_records(spark, sf001).drop("decoded_data")
    assert_same(spark_rows(result), duck_rows(duck(sf001), duckdb_sql.RESULT_METADATA_SQL), "result_records")
