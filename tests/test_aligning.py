"""Tests for row positions and the zip and select operators."""

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from millrace import (
    Counters,
    DefinitionError,
    Field,
    LengthMismatchError,
    TiedOrderError,
    field,
    filter_records,
    lit,
    map_records,
    parse_records,
    read_json_lines,
    records_from,
    select_records,
    with_position,
    zip_records,
)
from millrace.operators import positions
from tests.support import assert_rows, get_physical_plan, session_settings


@pytest.fixture
def feeds(spark):
    """Return a factory that builds one schemaless DataFrame per record list, ordered by ``n``."""
    return lambda *inputs: [
        records_from(spark, records, position="n") for records in inputs
    ]


@pytest.mark.parametrize("within", [[], ["shop"]])
@pytest.mark.parametrize("partitions", [1, 40])
def test_positions_match_sort_order(spark, monkeypatch, within, partitions):
    monkeypatch.setattr(positions, "ROWS_PER_RANGE", 1)
    rng = random.Random(partitions)
    shops = [None, "hot", "hot", "hot", "a", 'q"\\', "z"]
    labels = [None, "", "a", "é", "🙂", "${x}"]
    rows = [(n, rng.choice(shops), rng.choice(labels)) for n in range(3000)]
    rows += [(3000 + n, f"small {n // 2}", "a") for n in range(500)]
    group_counts, expected = Counter(), []
    for n, shop, label in sorted(
        rows, key=lambda row: (row[2] is None, row[2] or "", row[0])
    ):
        group = shop if within else None
        expected.append((n, shop, label, group_counts[group]))
        group_counts[group] += 1
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "n int, shop string, label string"
    )
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, settings):
        assert_rows(with_position(df, ["label", "n"], within=within), expected)


@pytest.mark.parametrize("within", [[], ["shop"]])
def test_zip_aligns_inputs_with_different_keys_and_lengths(spark, monkeypatch, within):
    monkeypatch.setattr(positions, "ROWS_PER_RANGE", 1)
    sizes = [
        {None: 900, "a": 40, "b": 700, "c": 5},
        {None: 100, "a": 800, "b": 700, "d": 300},
    ]
    inputs, groups = [], []
    for i, counts in enumerate(sizes):
        shops = random.Random(i).sample(
            list(counts), sum(counts.values()), counts=counts.values()
        )
        rows = [(n ** (i + 1), shop, n) for n, shop in enumerate(shops)]
        df = spark.createDataFrame(rows, f"n long, shop string, value{i} int")
        inputs.append(df if within else df.drop("shop"))
        groups.append(
            {s: [n for _, shop, n in rows if shop == s or not within] for s in counts}
        )
    shared_keys = [(shop,) for shop in (None, "a", "b")] if within else [()]
    expected = [
        (*key, pos, *pair)
        for key in shared_keys
        for pos, pair in enumerate(zip(*(group[(*key, None)[0]] for group in groups)))
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": 20}):
        assert_rows(
            zip_records(inputs, "n", within=within, on_length_mismatch="SKIP"), expected
        )


def test_rejects_duplicate_sort_keys(spark):
    df = spark.range(40_000)
    with pytest.raises(TiedOrderError, match="tied"):
        with_position(df.selectExpr("IF(id % 10 = 0, id, 0) AS n"), "n")
    with pytest.raises(PySparkException, match="tied"):
        with_position(df.selectExpr("greatest(id, 1) AS n"), "n").where(
            "pos < 0"
        ).count()


def test_field_names_are_case_sensitive(spark):
    lower_df = spark.sql("SELECT 1 n, 'a' status")
    upper_df = spark.sql("SELECT 1 n, 'b' Status")
    predicate = (field("status") == "a") & (field("Status") == "b")
    selected_df = select_records([lower_df, upper_df], "n", where=predicate)
    assert selected_df.columns == ["pos", "status", "Status"]
    assert_rows(selected_df, [(0, "a", "b")])
    mapped_df = map_records(upper_df, {"status": lit("a")}, keep_original=True)
    assert_rows(filter_records(mapped_df, predicate), [(1, "b", "a")])
    assert_rows(
        zip_records([mapped_df, lower_df], "n", on_conflict="LEFT"), [(0, "b", "a")]
    )


def test_with_position_handles_empty_input(spark):
    assert with_position(spark.range(0), "id").count() == 0


def test_zip_aligns_lines_regardless_of_file_splits(spark, tmp_path):
    for name, padding, lines_per_file in (("left", 5, 1000), ("right", 60, 300)):
        (tmp_path / name).mkdir()
        for start in range(0, 1000, lines_per_file):
            line_numbers = range(start, min(start + lines_per_file, 1000))
            text = "".join(
                f'{{"{name}": {n}}}{" " * (n % padding)}\n\n' for n in line_numbers
            )
            (tmp_path / name / f"{start:04}.jsonl").write_text(text)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        inputs = [
            read_json_lines(spark, f"{tmp_path}/{s}", order_column="at")
            for s in ("left", "right")
        ]
        assert_rows(
            zip_records(inputs, "at"),
            [(n, {"left": n, "right": n}) for n in range(1000)],
        )


def test_conflict_modes(feeds):
    inputs = feeds(
        [{"id": 1, "status": None}, {"id": 2}], [{"status": "ok"}, {"status": "new"}]
    )
    conflict_free_row = (1, {"id": 2, "status": "new"})
    counters = Counters("zip")
    left_df, right_df = (
        zip_records(inputs, "n", on_conflict=side) for side in ("LEFT", "RIGHT")
    )
    assert_rows(left_df, [(0, {"id": 1, "status": None}), conflict_free_row])
    assert_rows(right_df, [(0, {"id": 1, "status": "ok"}), conflict_free_row])
    assert_rows(
        zip_records(inputs, "n", on_error="SKIP", counters=counters),
        [conflict_free_row],
    )
    assert counters.result() == {"processed": 2, "passed": 1, "failed": 1, "dropped": 1}
    with pytest.raises(PySparkException, match="two inputs have the field status"):
        zip_records(inputs, "n").count()


@pytest.mark.parametrize("operator", [zip_records, select_records])
def test_malformed_line_keeps_position_and_counts_as_error(spark, feeds, operator):
    lines_df = spark.createDataFrame([(0, "{"), (1, '{"a": 1}')], "n long, line string")
    inputs = [
        parse_records(lines_df, "line", on_error="KEEP"),
        *feeds([{"b": 0}, {"b": 1}]),
    ]
    assert_rows(operator(inputs, "n", on_error="SKIP"), [(1, {"a": 1, "b": 1})])
    with pytest.raises(PySparkException, match="unreadable"):
        operator(inputs, "n").count()


def test_length_mismatch_modes(feeds):
    inputs = feeds([{"a": 1}], [{"b": 2}, {"b": 3}])
    with pytest.raises(LengthMismatchError, match="input1=1, input2=2"):
        zip_records(inputs, "n", on_error="SKIP")
    assert_rows(
        select_records(inputs, "n", on_length_mismatch="SKIP"), [(0, {"a": 1, "b": 2})]
    )
    assert_rows(select_records(inputs, "n", on_length_mismatch="DROP"), [])


def test_select_resolves_merged_and_per_input_fields(feeds):
    inputs = feeds(
        [{"a": 1, "own": "x"}, {"a": 5}], [{"a": 2, "b": 3}, {"a": 1, "b": 3}]
    )
    selected_df = select_records(
        inputs,
        "n",
        where=field("a") > field("$1.a"),
        fields={"sum": Field(field("a") + field('$2["b"]'), "INT")},
        keep_input_fields=[1],
    )
    assert_rows(selected_df, [(0, {"a": 1, "own": "x"}, 5)])


def test_single_input_requires_no_sort_key_or_shuffle(spark):
    df = spark.range(3)
    selected_df = select_records(
        [df], where=field("$1.id") > 0, fields={"next": field("id") + 1}
    )
    assert "Exchange" not in get_physical_plan(selected_df)
    assert_rows(selected_df, [(2,), (3,)])


def test_select_error_modes(feeds):
    inputs = feeds([{"total": "1"}, {"total": "bad"}])
    fields = {"total": Field("total", "INT")}
    counters = Counters("select")
    assert_rows(select_records(inputs, "n", fields=fields, on_error="SKIP"), [(0, 1)])
    result_df = select_records(
        inputs, "n", fields=fields, on_error="KEEP", counters=counters
    )
    assert_rows(result_df, [(0, False, 1, None), (1, True, None, ({"total": "bad"},))])
    assert counters.result() == {"processed": 2, "passed": 2, "failed": 1, "dropped": 0}
    with pytest.raises(PySparkException, match="field total: cast"):
        select_records(inputs, "n", fields=fields).count()


@pytest.mark.parametrize(
    ("operator", "options", "message"),
    [
        (zip_records, {}, "at least two inputs"),
        (select_records, {"keep_input_fields": [2]}, "not within 1..1"),
        (select_records, {"where": "$2.a"}, r"no aligned input \$2"),
        (select_records, {"position": "a"}, "name the position otherwise"),
    ],
)
def test_rejects_invalid_definitions(spark, operator, options, message):
    with pytest.raises(DefinitionError, match=message):
        operator([spark.sql("SELECT 1 AS n, 2 AS a")], "n", **options)
