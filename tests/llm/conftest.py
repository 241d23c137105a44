import itertools

import pytest

from tests.llm.support import DOCUMENT_SCHEMA, write_rows


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a factory for DataFrames backed by two Parquet files, by default of IDs and texts."""
    folder = tmp_path_factory.mktemp("corpus")
    table_ids = itertools.count()

    def make_dataframe(rows, schema=DOCUMENT_SCHEMA):
        return spark.read.schema(schema).parquet(
            write_rows(folder, next(table_ids), rows, schema)
        )

    return make_dataframe
