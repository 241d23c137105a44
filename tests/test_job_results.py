"""Check every job with an exact result against its SQL or a brute-force reference model."""

import tomllib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.types import StructType

from millrace.jobs.catalog import discover_jobs, equivalent_sql
from tests.model import documents, downloads, feeds, logs, orders, publishing, reviews
from tests.support import TABLES, assert_rows

JOBS = discover_jobs()
MODELS = {
    name: model
    for module in (documents, downloads, feeds, logs, orders, publishing, reviews)
    for name, model in vars(module).items()
    if name in JOBS
}
JOBS_WITH_SQL = [name for name in JOBS if equivalent_sql(name)]
# These return approximate or free-form results, so test_job_estimates.py checks their properties.
APPROXIMATE_JOBS = {
    "access_distinct_clients",
    "proxy_latency_quantiles",
    "any_standard_format_parse",
    "log_template_mining",
    "json_expression_run",
}
# These read directories of files and are covered by test_record_files.py and test_job_steps.py.
FILE_BASED_JOBS = {"load_order_files", "check_pattern_folders"}
EXPECTED_COLUMNS = tomllib.loads(
    Path(__file__).with_name("job_columns.toml").read_text("utf-8")
)


def run_job_and_check_schema(spark, tables, job_name):
    """Run a job, check its column names and types, and return the result."""
    result = JOBS[job_name](spark, tables.folder)
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(EXPECTED_COLUMNS[job_name]).simpleString()
    )
    return result


def with_tuples(value):
    """Recursively convert the structs in a DuckDB value to tuples."""
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        type(value)(map(with_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


@pytest.mark.parametrize("name", MODELS)
def test_job_matches_reference_model(spark, tables, name):
    result = run_job_and_check_schema(spark, tables, name)
    if name == "map_field_errors":
        result = result.where("contains(message, field)").drop("message")
    assert_rows(result, MODELS[name](tables))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, tables, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(tables.folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        expected = conn.sql(equivalent_sql(name)).fetchall()
    assert_rows(run_job_and_check_schema(spark, tables, name), with_tuples(expected))
