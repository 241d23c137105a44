"""Test reading record files across layouts and split sizes. Some are intentionally malformed."""

import gzip
import json
import random
import re
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from millrace import Counters, read_record_files
from millrace.jobs.event_files import load_order_files
from millrace.operators import skew
from millrace.sources import record_files
from tests.support import (
    assert_rows,
    json_lines,
    get_physical_plan,
    session_settings,
    measure_shuffle_bytes,
)

SPECIAL_STRINGS = ['}{"', "\\", "{{{", "],[", "é🙂"]
RECORDS = [
    {"n": n, "s": SPECIAL_STRINGS[n % 5] * (n % 7), "in": [{"a": {}}] * (n % 3)}
    for n in range(150)
]
JSON_RECORDS = [json.dumps(record, ensure_ascii=False) for record in RECORDS]
LAYOUTS = {
    "list": f"[{','.join(JSON_RECORDS)}]",
    "indented": json.dumps(RECORDS, indent=2),
    "lines": "\r\n".join(JSON_RECORDS) + "\n",
    "packed": "".join(JSON_RECORDS),
    "mixed": f"[] {JSON_RECORDS[0]} [{','.join(JSON_RECORDS[1:99])}][][{JSON_RECORDS[99]}] {' '.join(JSON_RECORDS[100:])}",
}
SINGLE_RECORD = '{"a": 1}'
MALFORMED = [
    *[
        f"[{SINGLE_RECORD}",
        f"{SINGLE_RECORD}]",
        f"[{SINGLE_RECORD} {SINGLE_RECORD}]",
        f"{SINGLE_RECORD},{SINGLE_RECORD}",
        f"[{SINGLE_RECORD},]",
        f"[[{SINGLE_RECORD}]]",
        "plain",
    ],
    *[
        f"[{SINGLE_RECORD},null]",
        f"{SINGLE_RECORD} 1",
        f'"{{}}" {SINGLE_RECORD}',
        f"{SINGLE_RECORD}}}",
        f"{SINGLE_RECORD}\n{{",
        '{"a": tru}',
        "}{",
    ],
    *[LAYOUTS["lines"][:-3], LAYOUTS["list"].replace('"n": 77', '"n: 77')],
]


@pytest.mark.parametrize("split_bytes", [1500, 10**8])
def test_reads_all_layouts_and_rejects_malformed_files(spark, tmp_path, split_bytes):
    files = {**LAYOUTS, **dict(enumerate(MALFORMED)), "none": " [] ", "empty": ""}
    for name, text in files.items():
        (tmp_path / str(name)).write_bytes(text.encode())
    (tmp_path / "lines.gz").write_bytes(gzip.compress(LAYOUTS["lines"].encode()))
    counters = Counters("files")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_record_files(spark, str(tmp_path), on_error="KEEP", counters=counters)
    expected = [
        (name, *row) for name in (*LAYOUTS, "lines.gz") for row in enumerate(RECORDS)
    ]
    rejected = [(str(index), None, None) for index in range(len(MALFORMED))]
    actual_df = df.selectExpr("substring_index(file_name, '/', -1)", "file_pos", "_raw")
    assert_rows(actual_df, expected + rejected)
    assert (
        counters.result().items()
        >= {"failed": len(rejected), "emitted": len(expected)}.items()
    )


@pytest.mark.parametrize(("block_bytes", "broadcast_bytes"), [(1, 2**24), (200, 0)])
def test_reads_records_across_block_boundaries(
    spark, tmp_path, monkeypatch, block_bytes, broadcast_bytes
):
    large_record = {"signs": "{+{-{", "in": RECORDS}
    files = {
        **LAYOUTS,
        **dict(enumerate(MALFORMED)),
        "long": json.dumps([large_record, {}, large_record]),
    }
    for name, text in files.items():
        (tmp_path / str(name)).write_bytes(text.encode())
    monkeypatch.setattr(record_files, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        df = read_record_files(spark, str(tmp_path), on_error="SKIP")
    expected = [(name, *row) for name in LAYOUTS for row in enumerate(RECORDS)]
    actual_df = df.selectExpr("substring_index(file_name, '/', -1)", "file_pos", "_raw")
    assert_rows(
        actual_df,
        expected
        + [("long", *row) for row in enumerate([large_record, {}, large_record])],
    )


def test_large_file_contents_are_not_shuffled(spark, tmp_path):
    # Use random text so that shuffle compression cannot hide the data volume.
    texts = [random.Random(n).randbytes(100).hex() for n in range(20_000)]
    file_size = (tmp_path / "list").write_text(
        json.dumps([{"in": {"s": text}} for text in texts])
    )

    def read_and_verify():
        df = read_record_files(spark, str(tmp_path))
        rows = df.selectExpr(
            "file_pos", "variant_get(_raw, '$.in.s', 'string')"
        ).collect()
        assert sorted(rows) == list(enumerate(texts))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": file_size // 3}):
        assert 0 < measure_shuffle_bytes(spark, read_and_verify) < file_size / 50


def test_record_numbering_does_not_rescan_text(spark, tmp_path):
    (tmp_path / "list").write_text(LAYOUTS["list"], "utf-8")
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        read_record_files(spark, str(tmp_path))
    plans = (
        call.args[0]._jdf.queryExecution().sparkPlan()
        for call in checkpoint_spy.call_args_list
    )
    scans = re.findall(
        r"Scan ExistingRDD.*texts#", "".join(plan.toString() for plan in plans)
    )
    # Expect one scan each for block totals, block boundaries and records within blocks.
    assert len(scans) == 3


@pytest.mark.parametrize("block_pieces", [1, 3, 1000])
def test_handles_edge_case_records_and_unmatched_braces_at_any_block_offset(
    spark, tmp_path, block_pieces
):
    # Synthetic edge cases: duplicate records, empty records, null values and invalid UTF-8.
    edge_cases = [
        b'{"s":"\xf0"}',
        b"{}",
        b'{"id":null}',
        b'{"id":1}',
        b'{"id":1}',
        b'{"s":"\xf0"}',
    ] * 2
    (tmp_path / "odd").write_bytes(b"[" + b",".join(edge_cases) + b"]")
    # Each file has an extra closing brace, offset by an extra opening brace later on.
    malformed_files = {
        f"surplus{n}": f"{SINGLE_RECORD * n}}}{SINGLE_RECORD * 4}{{{SINGLE_RECORD * n}"
        for n in range(4)
    }
    for name, text in malformed_files.items():
        (tmp_path / name).write_text(text)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": block_pieces}
    ):
        df = read_record_files(spark, str(tmp_path), on_error="KEEP")
    expected = [
        ("odd", n, json.loads(text.decode(errors="replace")))
        for n, text in enumerate(edge_cases)
    ]
    actual_df = df.selectExpr("substring_index(file_name, '/', -1)", "file_pos", "_raw")
    assert_rows(actual_df, expected + [(name, None, None) for name in malformed_files])


def test_malformed_file_fails_job_by_default(spark, tmp_path):
    (tmp_path / "cut.json").write_text(MALFORMED[0])
    with pytest.raises(PySparkException, match="the file is malformed"):
        read_record_files(spark, str(tmp_path)).count()


def test_writes_orders_and_file_report(spark, run, tmp_path):
    (folder := tmp_path / "input").mkdir()
    order = {
        "order_id": 7,
        "total_spent": "x",
        "items": [None],
        "pos": "own",
        "note": None,
    }
    (folder / "good").write_text(json.dumps([order]))
    (folder / "bad").write_text(MALFORMED[1])
    orders_df = load_order_files(spark, str(folder), run)
    assert_rows(orders_df, [(f"file:{folder}/good", 0, "7", None, None, 1)])
    assert_rows(run.outputs["files"].read().drop("file_name"), [(1, False), (0, True)])
    assert [line["record"] for line in json_lines(run.outputs["orders"].path)] == [
        order
    ]


@pytest.mark.parametrize(
    "names", [["list", "twice", "bad", "cut", "none", "empty"], ["empty"]]
)
def test_file_report_lists_only_files_with_records_or_errors(
    spark, run, tmp_path, names
):
    (folder := tmp_path / "input").mkdir()
    edge_cases = {
        "twice": SINGLE_RECORD * 2,
        "bad": MALFORMED[3],
        "cut": SINGLE_RECORD[:-1],
        "none": "[]",
        "empty": "",
    }
    for name in names:
        (folder / name).write_text((LAYOUTS | edge_cases)[name], "utf-8")
    load_order_files(spark, str(folder), run)
    record_counts = {"list": len(RECORDS), "twice": 2, "bad": 0, "cut": 0}
    expected = [
        (f"file:{folder}/{name}", n, n == 0)
        for name, n in record_counts.items()
        if name in names
    ]
    assert_rows(run.outputs["files"].read(), expected)
    counts = run.outputs["files"].counters["files"]
    assert (
        counts["emitted"]
        == run.outputs["orders"].rows
        == sum(row[1] for row in expected)
    )
    assert counts["failed"] == sum(row[2] for row in expected)
    assert counts["processed"] == len({*names} - {"empty"})


def test_file_report_does_not_scan_records(spark, run, tmp_path):
    (folder := tmp_path / "input").mkdir()
    (folder / "one").write_text(SINGLE_RECORD)
    with patch.object(run, "store", side_effect=run.store) as store_spy:
        load_order_files(spark, str(folder), run)
    plans = {
        call.args[0]: get_physical_plan(call.args[1])
        for call in store_spy.call_args_list
    }
    assert "_raw" in plans["orders"]
    assert "_raw" not in plans["files"] and "Exchange" not in plans["files"]
