"""Tests that each named query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest
from pyspark.sql import SparkSession

from hazeline.catalog import get_duckdb_sql, get_named_queries
from tests.support import assert_same_rows, run_duckdb, collect_rows

QUERIES = get_named_queries()
QUERIES_WITH_DUCKDB_SQL = [
    name for name, query in QUERIES.items() if get_duckdb_sql(query)
]
QUERIES_ENDING_WITH_CHECK = ["elt_restart_after_failure"]


def assert_matches_duckdb(spark: SparkSession, name: str, data_dir: str) -> int:
    result = QUERIES[name](spark, data_dir).toArrow()
    expected = run_duckdb(data_dir, get_duckdb_sql(QUERIES[name]))
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(result), collect_rows(expected))
    return result.num_rows


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES_WITH_DUCKDB_SQL)
def test_query_matches_duckdb_on_sample_data(spark, small_data, name):
    assert_matches_duckdb(spark, name, small_data)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_ENDING_WITH_CHECK]
)
def test_query_handles_empty_tables(spark, empty_data, name):
    if name in QUERIES_WITH_DUCKDB_SQL:
        assert_matches_duckdb(spark, name, empty_data)
    else:
        expected_row_counts = {
            "approx_network_coverage": 1,
            "admissions_risk_model": 3,
            "policy_effect_estimate": 4,
        }
        assert len(
            QUERIES[name](spark, empty_data).collect()
        ) == expected_row_counts.get(name, 0)
