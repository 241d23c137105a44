"""Tests for declarative flows and the CLI. All records and log lines are synthetic."""

import copy
import json

import pytest
from pyspark.errors import PySparkException

from millrace import DefinitionError, Flow, Run
from millrace.cli import main
from tests.support import assert_rows, json_lines

ORDERS = [
    {
        "user": {"id": "u1"},
        "active": True,
        "total": 120,
        "items": [{"price": 10}, {"price": "5"}],
    },
    {"user": {"id": "u2"}, "active": False, "total": 50.5, "items": [{"price": 8}]},
]
ORDER_INPUT = {
    "orders": {"format": "json_lines", "path": "orders.jsonl", "order_column": "line"}
}
TWO_STEP_FLOW = {
    "inputs": ORDER_INPUT,
    "tasks": [
        {"id": "amounts", "type": "map", "store": True, "fields": {"total": "total"}},
        {
            "id": "whole",
            "type": "map",
            "fields": {"total": {"expr": "total", "type": "int"}},
        },
    ],
}


@pytest.fixture
def inputs(tmp_path):
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    (input_dir / "orders.jsonl").write_text("\n".join(map(json.dumps, ORDERS)))
    (input_dir / "statuses.jsonl").write_text('{"status": "ok"}\n{"status": "pending"}')
    (input_dir / "app.log").write_text('INFO {"lines": [{"n": 2}, {"n": 3}]}\nno entry')
    return input_dir


def test_flow_runs_all_record_operators(run, inputs):
    alignment_options = {"from": ["orders", "statuses"], "order_by": "line"}
    tasks = [
        {
            "id": "large",
            "type": "filter",
            "from": "orders",
            "where": {"and": ["active", {"ge": ["total", 100]}]},
        },
        {
            "id": "sums",
            "type": "map",
            "fields": {"who": "user.id", "sum": {"SUM": "items[].price"}},
        },
        {
            "id": "items",
            "type": "unnest",
            "from": "orders",
            "path": "items[]",
            "as": "item",
        },
        {
            "id": "totals",
            "type": "aggregate",
            "group_by": "active",
            "aggregates": {"n": {"count": []}, "top": {"max": {"toInt": "item.price"}}},
            "store": {"format": "json", "compression": "gzip"},
        },
        {
            "id": "selected",
            "type": "select",
            **alignment_options,
            "fields": {"who": "$1.user.id", "is": "status"},
        },
        {"id": "zipped", "type": "zip", **alignment_options},
    ]
    status_input = {**ORDER_INPUT["orders"], "path": "statuses.jsonl"}
    flow = Flow({"inputs": {**ORDER_INPUT, "statuses": status_input}, "tasks": tasks})
    outputs = flow.run(run, inputs)
    assert list(outputs) == ["sums", "totals", "selected", "zipped"]
    assert_rows(outputs["sums"].read(), [("u1", 15)])
    assert outputs["sums"].counters["large"] == dict(
        processed=2, passed=1, failed=0, dropped=1
    )
    assert {"active": True, "n": 2, "top": 10} in json_lines(outputs["totals"].path)
    assert_rows(outputs["selected"].read(), [(0, "u1", "ok"), (1, "u2", "pending")])
    merged = [
        {**order, "status": status} for order, status in zip(ORDERS, ["ok", "pending"])
    ]
    assert_rows(outputs["zipped"].read(), enumerate(merged))


def test_flow_parses_logs_and_reshapes_documents(run, inputs):
    grok = {"patterns": "%{LEVEL} %{GREEDYDATA:body}", "definitions": {"LEVEL": "INFO"}}
    doubled = {
        "each": [{"reach": "lines"}, {"object": {"twice": {"multiply": ["n", 2]}}}]
    }
    tasks = [
        {"id": "entries", "type": "parse_text", "column": "line_text", "grok": grok},
        {"id": "bodies", "type": "parse_json", "column": "body"},
        {"id": "items", "type": "reshape_items", "shape": doubled},
        {
            "id": "sums",
            "type": "reshape_values",
            "from": "bodies",
            "shape": {"sum": {"gather": "lines.n"}},
        },
    ]
    flow = Flow(
        {"inputs": {"log": {"format": "lines", "path": "app.log"}}, "tasks": tasks}
    )
    outputs = flow.run(run, inputs)
    assert_rows(outputs["items"].read(), [(4.0,), (6.0,)])
    assert_rows(outputs["sums"].read(), [(5.0,)])


def test_failed_flow_resumes_from_last_stored_task(spark, run, inputs):
    with pytest.raises(PySparkException, match="expected INT, got 50.5"):
        Flow(TWO_STEP_FLOW).run(run, inputs)
    (inputs / "orders.jsonl").write_text('{"total": 7}')
    config = copy.deepcopy(TWO_STEP_FLOW)
    resumed_run = Run(spark, run.folder.path, resume=True)
    config["tasks"][1]["on_error"] = "skip"
    assert_rows(Flow(config).run(resumed_run, inputs)["whole"].read(), [(120,)])
    config["tasks"][0]["on_error"] = "null"
    assert_rows(Flow(config).run(resumed_run, inputs)["whole"].read(), [(7,)])


@pytest.mark.parametrize(
    ("task", "message"),
    [
        (None, "at least one task"),
        ({"type": "sort"}, "task t: unknown task type 'sort'"),
        ({"type": "map"}, "fields is required"),
        ({"type": "map", "fields": {}}, "fields: it must not be empty"),
        (
            {"type": "map", "fields": {"a": {"expr": "a", "type": "date"}}},
            "a: unknown type 'date'",
        ),
        (
            {"type": "filter", "where": "a", "on_error": "null"},
            "one of FAIL, SKIP, KEEP",
        ),
        ({"type": "filter", "where": "a", "limit": 1}, "unknown setting 'limit'"),
        ({"type": "filter", "where": "a > 1"}, "not a field path"),
        ({"type": "filter", "where": {"like": ["a", "b"]}}, "unknown function 'like'"),
        ({"type": "filter", "where": {"not": ["a", "b"]}}, "does not take 2"),
        (
            {"type": "filter", "where": "a", "from": "later"},
            "neither an input nor an earlier task",
        ),
        ({"type": "filter", "where": "a", "id": "orders"}, "used twice"),
        ({"type": "filter", "where": "a", "id": "../up"}, "a task id is a word"),
        (
            {"type": "aggregate", "group_by": [], "aggregates": {"n": {"count": []}}},
            "not be empty",
        ),
        ({"type": "zip", "order_by": "line"}, "at least 2 input"),
        (
            {"type": "parse_text", "column": "a", "grok": "%{NOWHERE}"},
            "unknown pattern name",
        ),
    ],
)
def test_rejects_invalid_flows_without_spark_session(task, message):
    with pytest.raises(DefinitionError, match=message):
        Flow({"inputs": ORDER_INPUT, "tasks": [{"id": "t", **task}] if task else []})


@pytest.mark.parametrize(
    ("task", "message"),
    [
        (
            {"type": "parse_text", "column": "total", "grok": "[a"},
            "no valid expression",
        ),
        ({"type": "parse_json", "column": "nowhere"}, "`nowhere` cannot be resolved"),
        ({"type": "select", "keep_input_fields": [2]}, "not within 1..1"),
    ],
)
def test_rejects_invalid_last_task_before_running_any_task(run, inputs, task, message):
    flow = Flow(
        {
            "inputs": ORDER_INPUT,
            "tasks": [TWO_STEP_FLOW["tasks"][0], {"id": "last", **task}],
        }
    )
    with pytest.raises(DefinitionError, match=f"task last: .*{message}"):
        flow.run(run, inputs)
    assert run.folder.names() == []


def test_yaml_and_json_define_the_same_flow(tmp_path):
    yaml = pytest.importorskip("yaml")
    (tmp_path / "flow.yaml").write_text(yaml.safe_dump(TWO_STEP_FLOW))
    (tmp_path / "flow.json").write_text(json.dumps(TWO_STEP_FLOW))
    for name in ("flow.yaml", "flow.json"):
        tasks = Flow.load(tmp_path / name).tasks
        assert [task.definition for task in tasks.values()] == TWO_STEP_FLOW["tasks"]


def test_cli_runs_flow(spark, inputs, tmp_path, capsys):
    path = tmp_path / "flow.json"
    path.write_text(json.dumps({**TWO_STEP_FLOW, "tasks": TWO_STEP_FLOW["tasks"][:1]}))
    assert (
        main(["flow", str(path), "--input", str(inputs), "--output", f"{tmp_path}/out"])
        == 0
    )
    assert json.loads(capsys.readouterr().out)["amounts"]["rows"] == 2


def test_cli_runs_job_and_reports_counters(spark, sample, tmp_path, capsys):
    path_args = ["--input", sample.folder, "--output", str(tmp_path)]
    assert main(["run", "zip_skip_conflicts", *path_args, "--set", "strict=false"]) == 0
    result = json.loads(capsys.readouterr().out)["orders"]
    assert (
        spark.read.parquet(result["path"]).count()
        == result["counters"]["zip"]["passed"]
    )
    assert main(["run", "zip_skip_conflicts", *path_args, "--set", "colour=red"]) == 1
    assert "no option 'colour'" in capsys.readouterr().err


def test_cli_lists_jobs(capsys):
    assert main(["jobs"]) == 0
    assert "\nsku_revenue: Store the units sold" in capsys.readouterr().out
