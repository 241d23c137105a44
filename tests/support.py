"""Helpers for writing test tables and comparing results."""

import gzip
import json
import math
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, VariantVal

from millrace.jobs import tables
from millrace.sources.tables import Table

TABLES = {
    table.name: table for table in vars(tables).values() if isinstance(table, Table)
}


def write_table(data_dir, name, rows, part="part-0"):
    """Write row tuples to a table as a Parquet part file. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name].schema))
    path = Path(data_dir, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), path / "_draft")
    (path / "_draft").rename(path / f"{part}.parquet")


class Tables(dict):
    """Lazily loaded Parquet tables in a directory, as lists of dicts sorted by the first column."""

    def __init__(self, folder):
        super().__init__()
        self.folder = str(folder)

    def __missing__(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        self[name] = table.sort_by(table.column_names[0]).to_pylist()
        return self[name]


def _to_python_value(value):
    if isinstance(value, VariantVal):
        return value.toPython()
    if isinstance(value, list):
        return [_to_python_value(item) for item in value]
    return tuple(map(_to_python_value, value)) if isinstance(value, tuple) else value


def collect_rows(df):
    """Collect a DataFrame, converting structs to tuples and variants to Python values."""
    return _to_python_value(df.collect())


def collect_last_column(df):
    """Collect the values of a DataFrame's last column."""
    return [row[-1] for row in collect_rows(df)]


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 3, [_sort_key(item) for item in value]
    if isinstance(value, (int, float, Decimal)):
        return 1, value
    return (0, "") if value is None else (2, str(value))


def _values_equal(actual, expected):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)


def assert_rows(df, expected):
    """Assert that a DataFrame contains exactly the expected rows, ignoring order."""
    actual, expected = sorted(collect_rows(df), key=_sort_key), sorted(
        expected, key=_sort_key
    )
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _values_equal(row, expected_row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got and expected: {mismatches[:3]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def json_lines(output_dir):
    """Read the records from the JSON Lines part files in a directory (non-recursive)."""
    files = sorted(Path(output_dir.removeprefix("file:")).glob("part-*"))
    contents = [
        gzip.decompress(f.read_bytes()) if f.suffix == ".gz" else f.read_bytes()
        for f in files
    ]
    return [json.loads(line) for content in contents for line in content.splitlines()]


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the size in bytes of the shuffle files for its checkpoints."""
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(name) for name in disk_manager.localDirsString()]
    df_class = type(spark.range(0))

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    # The mock references every checkpointed DataFrame, so Spark won't clean up their shuffle files.
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ):
        action()
        return sum(
            file.stat().st_size for file in list_shuffle_files() - existing_files
        )


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
