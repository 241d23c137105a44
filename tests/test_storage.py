"""Tests for file readers, record writers, versioned outputs and merged tables."""

import gzip
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from millrace import (
    DefinitionError,
    Field,
    MillraceError,
    Run,
    filter_records,
    map_records,
    read_json_documents,
    read_json_lines,
    read_lines,
    records_from,
)
from millrace.sinks.upserts import MergedTable, earliest_value, latest_value
from tests.support import assert_rows, json_lines, collect_rows, collect_last_column


def test_records_from_memory(spark):
    record = {
        "exact": Decimal("0.10000000000000000001"),
        "at": datetime(2024, 1, 1),
        "none": None,
    }
    assert collect_last_column(records_from(spark, record)) == [
        {**record, "at": "2024-01-01T00:00:00+00:00"}
    ]
    assert records_from(spark, None).count() == 0
    with pytest.raises(DefinitionError):
        records_from(spark, [1])


def test_read_lines_decodes_utf8_and_quoted_lines(spark, tmp_path):
    (tmp_path / "a.log.gz").write_bytes(gzip.compress('é\r\n"a\\tb"\n"a" b\n'.encode()))
    assert collect_last_column(read_lines(spark, str(tmp_path))) == [
        "é",
        "a\tb",
        '"a" b',
    ]


def test_read_json_lines_skips_blank_lines(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"a": 1}\n \n{"a": 2}\n')
    assert collect_last_column(read_json_lines(spark, str(tmp_path))) == [
        {"a": 1},
        {"a": 2},
    ]


def test_multiline_json_document_is_read_as_one_row(spark, tmp_path):
    (tmp_path / "a.json").write_text('{\n  "a": [\n    1\n  ]\n}\n')
    assert collect_last_column(read_json_documents(spark, str(tmp_path))) == [
        {"a": [1]}
    ]


@pytest.mark.parametrize("schemaless", [False, True])
@pytest.mark.parametrize(
    ("format", "compression"), [("JSON", None), ("JSON", "gzip"), ("PARQUET", "zstd")]
)
def test_round_trip_preserves_schema_and_rows(
    spark, run, format, compression, schemaless
):
    df = spark.sql(
        r"""SELECT 1.10BD AS `a.b`, 0.1D + 0.2D AS d, TIMESTAMP '1969-12-31 23:59:59.999999Z' AS t,
            TIMESTAMP_NTZ '2025-03-09 02:30:00' AS n, array('', NULL, 'é\n') AS l, int(NULL) AS e,
            parse_json('{"present": null, "nested": {"x": [1, "2"]}}') AS _raw"""
    )
    df = df if schemaless else df.withColumnRenamed("_raw", "v")
    stored_df = run.store(
        "records", df, format, compression=compression, drop_nulls=False
    ).read()
    assert (stored_df.dtypes, collect_rows(stored_df)) == (df.dtypes, collect_rows(df))


def test_json_output_is_flat_and_drops_top_level_nulls(spark, run):
    records_df = records_from(
        spark, [{"n": "1", "gone": None, "kept": {"x": None}}, {"n": "bad"}]
    )
    mapped_df = map_records(
        records_df, {"n": Field("n", "INT")}, keep_original=True, on_error="NULL"
    )
    assert json_lines(run.store("a", mapped_df, "JSON").path) == [
        {"n": 1, "kept": {"x": None}},
        {},
    ]
    assert json_lines(run.store("b", mapped_df, "JSON", drop_nulls=False).path)[1] == {
        "n": None
    }


def test_json_output_rejects_non_object_documents(spark, run):
    with pytest.raises(PySparkException, match="only objects"):
        run.store("lists", spark.sql("SELECT parse_json('[1]') AS _raw"), "JSON")


def test_rerun_replaces_output_only_on_success(spark, run):
    run.store("numbers", spark.range(3))
    rerun = Run(spark, run.folder.path)
    rerun.store("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        rerun.store("numbers", spark.range(5).where("assert_true(id < 4) IS NULL"))
    assert_rows(run.latest("numbers").read(), [(0,), (1,)])
    assert len((run.folder / "numbers").names()) == 2


@pytest.mark.parametrize("stopped_in", ["first", "second"])
def test_resume_reuses_only_steps_completed_by_failed_run(spark, tmp_path, stopped_in):
    def run_pipeline(num_rows, resume=False, fail_at=None):
        run = Run(spark, str(tmp_path), resume)

        def run_step(name, build_df):
            assertion_expr = f"assert_true({name != fail_at}) IS NULL"
            return run.step(name, lambda: build_df().where(assertion_expr)).read()

        return run_step(
            "second", lambda: run_step("first", lambda: spark.range(num_rows))
        ).count()

    assert run_pipeline(1) == 1
    with pytest.raises(PySparkException):
        run_pipeline(2, fail_at=stopped_in)
    assert run_pipeline(3, resume=True) == {"first": 3, "second": 2}[stopped_in]


def test_counters_are_stored_even_when_output_is_empty(spark, run):
    flags_df = spark.range(3).selectExpr("id < 0 AS flag")
    empty_df = filter_records(flags_df, "flag", counters=run.counters("filter"))
    run.store("counts", empty_df.groupBy("flag").count())
    output = run.latest("counts")
    assert output.rows == 0
    assert output.counters == {
        "filter": {"processed": 3, "passed": 0, "failed": 0, "dropped": 3}
    }


def test_counters_are_stored_only_with_downstream_output(spark, run):
    filtered_df = filter_records(spark.range(3), True, counters=run.counters("filter"))
    assert run.store("unrelated", spark.range(1)).counters == {}
    assert run.store("related", filtered_df).counters["filter"]["passed"] == 3


def test_reading_counters_before_any_action_raises_without_blocking(spark, run):
    filtered_df = filter_records(spark.range(3), True, counters=run.counters("filter"))
    with pytest.raises(MillraceError, match="filter has no counts"):
        run.unreported_counters()
    assert filtered_df.count() == run.unreported_counters()["filter"]["passed"]


def test_cleanup_after_failure_removes_only_scratch_data(spark, run):
    run.store("kept", spark.range(1))
    with pytest.raises(ZeroDivisionError), run.scratch() as scratch:
        assert Path(scratch.store("temporary", spark.range(1)).path).exists()
        raise ZeroDivisionError
    assert run.folder.names() == ["kept"]


def test_merged_table_upserts_batches_and_ignores_replays(spark, run):
    def open_table():
        aggregations = {
            "n": "sum(n)",
            "oldest": earliest_value("oldest"),
            "newest": latest_value("newest"),
        }
        return MergedTable(run, "table", "key", aggregations, max_layers=2)

    def make_batch(key, value):
        return spark.sql(
            f"SELECT string({key}) key, 1 n, int({value}) oldest, int({value}) newest"
        )

    updates = [("'a'", "NULL"), ("NULL", 5), ("'a'", 6), ("'a'", 7), ("'a'", "NULL")]
    for batch_id, update in enumerate(updates):
        assert open_table().merge(make_batch(*update), batch_id)
        assert not open_table().merge(make_batch(*update), batch_id)
    with pytest.raises(PySparkException):
        open_table().merge(make_batch("'a'", "raise_error('stopped')"), 9)
    assert_rows(open_table().read(), [("a", 4, 6, 7), (None, 1, 5, 5)])


def test_small_merges_avoid_full_rewrite_and_expire_old_versions(spark, run):
    def make_batch(start, end):
        return spark.range(start, end, numPartitions=1).selectExpr("id", "1L AS n")

    previous_run = Run(spark, run.folder.path)
    MergedTable(previous_run, "table", "id", {"n": "sum(n)"}).merge(
        make_batch(0, 10_000), 0
    )
    MergedTable(previous_run, "table", "id", {"n": "sum(n)"}).merge(make_batch(0, 5), 1)
    table = MergedTable(run, "table", "id", {"n": "sum(n)"}, keep_versions=1)
    rows_written = 0
    for i in range(1, 31):
        table.merge(make_batch(5 * i, 5 * i + 5), i + 1)
        rows_written += run.outputs["table"].rows
    assert rows_written < 5 * 150
    assert_rows(table.read().groupBy("n").count(), [(1, 9845), (2, 155)])
    assert len(run.versions("table")) < 12
    assert table.obsolete() == [previous_run.outputs["table"].path]


def test_removing_folder_not_created_by_run_raises(run):
    with pytest.raises(PermissionError):
        run.folder.remove()
