"""Tests for job outputs, counters, input validation, resuming and failure handling."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row

from millrace import PatternError, ReconciliationError, Run
from millrace.cli import main
from millrace.jobs import (
    app_logs,
    directory,
    downloads,
    event_files,
    feeds,
    order_loading,
)
from millrace.jobs.catalog import discover_jobs
from millrace.jobs.reconciliation import all_operators_fanout, reconcile
from tests.model import downloads as download_model
from tests.model import feeds as feed_model
from tests.odd_tables import LOG_SAMPLES, NOON, make_edge_case_tables
from tests.support import (
    TABLES,
    Tables,
    assert_rows,
    json_lines,
    collect_rows,
    collect_last_column,
    write_table,
)

JOBS = discover_jobs()


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "input").mkdir()
    return tmp_path / "input"


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_table(folder, name, [])
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "access_distinct_clients",
        "account_statements",
        "field_cast_profile",
        "log_template_mining",
        "normalize_api_records",
        "normalize_files_fail_fast",
        "product_catalog_upsert",
        "select_scored_orders",
        "sku_revenue",
        "stream_customer_totals",
        "stream_log_ingest",
        "zip_filter_map_chain",
    ],
)
def test_empty_input_returns_empty_result(spark, empty_tables, name):
    assert collect_rows(JOBS[name](spark, empty_tables)) == []


@pytest.mark.parametrize(
    ("name", "message"),
    [
        ("normalize_files_fail_fast", r"field \w+: (cast|path|missing|unreadable)"),
        ("aggregate_null_on_error", "field customer_id: path"),
        ("checkout_summary", "unreadable|expected a number"),
        ("grok_typed_captures", r"field \w+: cast: expected \w+, got \S+"),
        ("zip_skip_conflicts", "two inputs have the field (status|amount|active)"),
    ],
)
def test_strict_mode_raises_descriptive_error(spark, odd, name, message):
    with pytest.raises(PySparkException, match=message):
        JOBS[name](spark, odd.folder, strict=True).count()


def test_every_order_is_either_normalized_or_quarantined(spark, run, odd):
    order_loading.normalize_api_records(spark, odd.folder, run)
    output = run.outputs["customers"]
    accepted, rejected = (
        json_lines(f"{output.path}/route={route}") for route in ("accepted", "rejected")
    )
    payloads = {row["record_id"]: row["payload"] for row in odd["order_records"]}
    assert sorted(record["record_id"] for record in accepted + rejected) == list(
        payloads
    )
    assert all(
        None not in record.values() and "payload" not in record for record in accepted
    )
    assert all(
        record.get("payload") == payloads[record["record_id"]] for record in rejected
    )
    reasons = {record["error"]["reason"] for record in rejected}
    assert reasons == {"unreadable", "missing", "path", "cast"}
    counts = output.counters["normalize"]
    assert counts["processed"] == len(payloads)
    assert counts["failed"] == counts["dropped"] == len(rejected)


def test_rows_kept_on_error_count_as_failed_and_passed(spark, run, odd):
    rows = JOBS["filter_keep_on_error"](spark, odd.folder, run).collect()
    counts = run.outputs["orders"].counters["filter"]
    assert (counts["passed"], counts["failed"]) == (
        len(rows),
        sum(row.failed for row in rows),
    )


def test_only_valid_files_are_written(spark, run, odd):
    report_df = order_loading.normalize_files_fail_fast(spark, odd.folder, run)
    written_counts_df = run.outputs["orders"].read().groupBy("file_name").count()
    assert_rows(
        written_counts_df,
        collect_rows(report_df.where("ok").select("file_name", "n_written")),
    )
    assert run.folder.names() == ["file_report", "orders"]


def test_jobs_support_raw_file_input(spark, run, folder):
    order = {
        "user": {"id": 7},
        "createdAt": None,
        "active": "true",
        "eventId": "e",
        "value": 1,
    }
    (folder / "orders.jsonl").write_text(json.dumps(order))
    (folder / "app.log").write_text(f"{LOG_SAMPLES['app'][5]}\nno entry\n")
    orders_df = order_loading.normalize_api_records(spark, str(folder), from_files=True)
    assert collect_rows(orders_df.select("customer_id", "is_active")) == [("7", True)]
    entries_df = app_logs.app_log_parse(spark, str(folder), from_files=True)
    assert collect_last_column(entries_df) == ["session moved via gw.example.test"]
    event_files.record_file_layouts(
        spark, str(folder), run, from_files=True, compression="gzip"
    )
    events, rejected = (
        json_lines(f"{run.outputs['events'].path}/route={route}")
        for route in ("accepted", "rejected")
    )
    assert [event["event_id"] for event in events] == ["e"]
    assert rejected == [{"file_name": f"file:{folder}/app.log"}]


def test_directory_flatten_preserves_null_fields(spark, run, odd):
    columns = directory.directory_flatten(spark, odd.folder, run).columns
    assert {tuple(record) for record in json_lines(run.outputs["entries"].path)} == {
        tuple(columns)
    }


@pytest.mark.parametrize("name", ["expensive_products", "zip_filter_map_chain"])
def test_resumed_job_does_not_reread_input(spark, run, odd, name):
    rows = collect_rows(JOBS[name](spark, odd.folder, run))
    assert_rows(
        JOBS[name](spark, "no such folder", Run(spark, run.folder.path, resume=True)),
        rows,
    )


def test_fused_pipeline_matches_materialized_tasks(spark, run, odd):
    chained_df = feeds.zip_filter_map_chain(spark, odd.folder, run)
    assert list(run.outputs) == ["merged", "active", "payments"]
    assert_rows(
        feeds.zip_filter_map_chain(spark, odd.folder, fused=True),
        collect_rows(chained_df),
    )


@pytest.mark.parametrize(
    ("format", "compression"), [("JSON", "gzip"), ("PARQUET", "none")]
)
def test_merged_feeds_round_trip_in_each_format(spark, odd, format, compression):
    df = feeds.select_store_read_back(
        spark, odd.folder, format=format, compression=compression
    )
    assert_rows(df, feed_model.select_store_read_back(odd))


@pytest.mark.parametrize("name", ["zip_feeds_store", "zip_filter_map_chain"])
def test_rejects_feeds_with_mismatched_row_counts(
    spark, run, odd, folder, caplog, name
):
    write_table(folder, "feed_orders", make_edge_case_tables()["feed_orders"][:2])
    write_table(folder, "feed_customers", make_edge_case_tables()["feed_customers"][:3])
    result = JOBS[name](spark, str(folder), run)
    assert result.count() == 0
    assert run.folder.names() == ([] if name == "zip_feeds_store" else ["_attempts"])
    assert result.dtypes == JOBS[name](spark, odd.folder).dtypes
    assert "input1=2, input2=3" in caplog.text


def test_rejected_run_exits_nonzero_and_preserves_previous_result(
    spark, run, folder, capsys
):
    command = [
        "run",
        "zip_feeds_store",
        "--input",
        str(folder),
        "--output",
        run.folder.path,
    ]
    for feed in ("feed_orders", "feed_customers"):
        write_table(folder, feed, make_edge_case_tables()[feed][:2])
    assert main(command) == 0
    write_table(
        folder, "feed_orders", make_edge_case_tables()["feed_orders"][2:3], "more"
    )
    assert main(command) == 1
    assert "input1=3, input2=2" in capsys.readouterr().err
    assert run.latest("result").rows == 2


def test_metadata_columns_do_not_shadow_record_fields(spark, run, folder):
    user_fields = {"pos": "a", "record_id": "b", "_record_id": "c", "record": "d"}
    write_table(
        folder,
        "order_records",
        [(7, "f", 1, NOON, json.dumps({**user_fields, "items": [1]}))],
    )
    order_loading.explode_order_items(spark, str(folder), run, format="JSON")
    order_loading.map_keep_original(spark, str(folder), run)
    items, orders = (
        json_lines(run.outputs[name].path) for name in ("order_items", "orders")
    )
    assert items == [{"record_id": 7, "pos": 0, "record": {**user_fields, "item": 1}}]
    assert orders == [{"record_id": 7, "record": {**user_fields, "items": [1]}}]


def test_catalog_upsert_matches_model_after_incremental_loads_and_replay(
    spark, run, folder
):
    pages = sorted(make_edge_case_tables()["api_pages"])
    write_table(folder, "api_pages", pages[:250], "early")
    downloads.product_catalog_upsert(spark, str(folder), run, increments=1)
    write_table(folder, "api_pages", pages[250:], "late")
    downloads.product_catalog_upsert(spark, str(folder), run, increments=2)
    replayed_df = downloads.product_catalog_upsert(spark, str(folder), run)
    assert_rows(replayed_df, download_model.product_catalog_upsert(Tables(folder)))


def test_rejects_unknown_pattern_before_reading_input(spark):
    with pytest.raises(PatternError, match="NOWHERE"):
        app_logs.app_log_parse(spark, "no such folder", pattern="%{NOWHERE}")


@pytest.mark.parametrize("money", ["%{MONEY}", "%{NOWHERE}", "[0-9"])
def test_rejects_invalid_pattern_definition_before_reading_input(
    spark, folder, caplog, money
):
    (folder / "shop").write_text(f"PAY_REF a\nORDER_REF b\nMONEY {money}")
    payments_df = app_logs.grok_custom_patterns(
        spark, "no such folder", pattern_folders=[folder]
    )
    assert (payments_df.count(), len(payments_df.columns)) == (0, 6)
    assert "the run was refused" in caplog.text


def test_fanout_purges_outputs_on_failure(spark, run, folder):
    write_table(folder, "stored_orders", make_edge_case_tables()["stored_orders"])
    (folder / "feed_orders.parquet").write_text(
        "made up for the test: this is no Parquet file"
    )
    with pytest.raises(Exception, match="feed_orders"):
        all_operators_fanout(spark, str(folder), run)
    assert run.folder.names() == []


def test_reconciliation_fails_on_mismatched_outputs():
    summary = {task: Row(n_rows=2, amount=5) for task in ("map", "zip")}
    with pytest.raises(ReconciliationError, match="amount"):
        reconcile({**summary, "aggregate": Row(n_rows=1, amount=4)})
