"""Tests for streaming jobs across restarts, replays and micro-batch boundaries."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from millrace import DefinitionError, Run, aggregate_records, with_position, zip_records
from millrace.functions.aggregates import last
from millrace.jobs import streams
from millrace.jobs.tables import LOG_LINES, ORDER_RECORDS
from tests.model import documents, logs, orders
from tests.odd_tables import make_edge_case_tables
from tests.support import Tables, assert_rows, write_table

STREAMS = {
    "stream_error_alerts": ("topic_messages", logs),
    "stream_checkout_totals": ("topic_messages", documents),
    "stream_level_counts": ("topic_messages", logs),
    "stream_order_items": ("order_records", orders),
    "stream_customer_totals": ("order_records", orders),
    "stream_log_ingest": ("log_lines", logs),
}


def delete_last_commit(run):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    (commits_dir,) = Path(run.folder.path).glob("checkpoints/*/commits")
    latest_commit = max(commits_dir.glob("[0-9]*"))
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_after_restart_is_idempotent(spark, run, tmp_path, name):
    table_name, reference_model = STREAMS[name]
    job = getattr(streams, name)
    rows = make_edge_case_tables()[table_name]
    input_dir = str(tmp_path / "input")
    write_table(input_dir, table_name, rows[0::3], "first")
    job(spark, input_dir, run)
    delete_last_commit(run)
    write_table(input_dir, table_name, rows[1::3], "second")
    write_table(input_dir, table_name, rows[2::3], "third")
    result_df = job(spark, input_dir, Run(spark, run.folder.path), files_per_batch=1)
    assert_rows(result_df, getattr(reference_model, name)(Tables(input_dir)))


def test_running_stream_picks_up_new_files(spark, tmp_path):
    rows = make_edge_case_tables()["log_lines"]
    input_dir = str(tmp_path / "input")
    run = Run(spark, str(tmp_path / "output"), every="1 second")
    write_table(input_dir, "log_lines", rows[::2], "first")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(streams.stream_log_ingest, spark, input_dir, run)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_table(input_dir, "log_lines", rows[1::2], "second")
            while query.lastProgress.batchId < 1:
                query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(future.result(), logs.stream_log_ingest(Tables(input_dir)))


@pytest.mark.parametrize("name", ["stream_log_ingest", "stream_customer_totals"])
def test_stream_starts_with_no_input_files(spark, tmp_path, name):
    assert getattr(streams, name)(spark, str(tmp_path)).count() == 0


def test_stream_reads_partition_columns(spark, odd, tmp_path):
    lines_df = LOG_LINES.read(spark, odd.folder)
    lines_df.write.partitionBy("log_type").parquet(f"{tmp_path}/log_lines.parquet")
    assert_rows(
        streams.stream_log_ingest(spark, str(tmp_path)), logs.stream_log_ingest(odd)
    )


def test_bounded_state_deduplicates_and_keeps_late_messages(spark, odd):
    counts_df = streams.stream_level_counts(
        spark, odd.folder, files_per_batch=1, remember_for="1 hour"
    )
    assert_rows(counts_df, logs.stream_level_counts(odd))


def test_dead_letter_records_preserve_payload(spark, run, odd):
    totals_df = streams.stream_checkout_totals(spark, odd.folder, run)
    accepted_ids = {row.message_id for row in totals_df.collect()}
    checkouts = [row for row in odd["topic_messages"] if row["topic"] == "checkouts"]
    expected = {
        (m["message_id"], m["payload"])
        for m in checkouts
        if m["message_id"] not in accepted_ids
    }
    dead_letter_df = spark.read.parquet(f"{run.folder.path}/checkouts").where(
        "route = 'rejected'"
    )
    assert_rows(dead_letter_df.select("message_id", "payload"), expected)


def test_each_batch_logs_its_counters(spark, odd, caplog):
    with caplog.at_level("INFO", "millrace"):
        streams.stream_order_items(spark, odd.folder, files_per_batch=1)
    counter_logs = [message for message in caplog.messages if "'failed'" in message]
    assert [message.split(":")[0] for message in counter_logs] == [
        "order_items batch 0",
        "order_items batch 1",
    ]


def test_order_dependent_operators_reject_streaming_input(spark, odd):
    stream_df = ORDER_RECORDS.stream(spark, odd.folder)
    for operation in (
        lambda: with_position(stream_df, "record_id"),
        lambda: zip_records([stream_df, stream_df], "record_id"),
        lambda: aggregate_records(
            stream_df, "file_name", {"a": last("payload")}, order_by="record_id"
        ),
    ):
        with pytest.raises(DefinitionError, match="which a stream does not have"):
            operation()
