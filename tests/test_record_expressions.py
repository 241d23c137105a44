"""Test record expressions against schemaless and typed versions of the same record."""

import json
import random
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, inline, trim

from millrace import DefinitionError, field, lit, map_records, optional, parse_records
from millrace.functions import records as R
from tests.model.values import quotient
from tests.support import collect_rows, collect_last_column

RECORD = {
    "n": 7,
    "price": "19.99",
    "word": "abc",
    "nothing": None,
    "yes": True,
    "person": {"first name": "Ada", "address": None},
    "items": [{"price": 1}, {"price": None}, None, {"price": 3}],
    "texts": ["10.50", "9.25"],
    "empty": [],
    "orders": [{"lines": [{"price": 1}, {"price": 2}]}, {"lines": []}],
    "grid": [[1, 2], [3, 4]],
}
SCHEMA = """n int, price string, word string, nothing string, yes boolean,
    person struct<`first name`: string, address: struct<city: string>>,
    items array<struct<price: int>>, texts array<string>, empty array<int>,
    orders array<struct<lines: array<struct<price: int>>>>, grid array<array<int>>"""
ABSENT, FAILS = "absent", "error"

CASES = {
    "quoted key": (field('person["first name"]'), "Ada"),
    "missing key": (field("person.age"), ABSENT),
    "missing parent": (field("company.name"), ABSENT),
    "null parent": (field("person.address.city"), None),
    "key of a scalar": (field("n.digits"), FAILS),
    "keys are case-sensitive": (field("N"), ABSENT),
    "index": (field("items[3].price"), 3),
    "two indexes": (field("grid[1][0]"), 3),
    "index out of range": (field("items[4].price"), ABSENT),
    "index of an object": (field("person[0]"), FAILS),
    "expansion keeps nulls": (field("items[].price"), [1, None, None, 3]),
    "expansion keeps nesting": (field("orders[].lines[].price"), [[1, 2], []]),
    "expansion of a scalar": (field("word[]"), FAILS),
    "expansion into scalars": (field("texts[].price"), FAILS),
    "strings add as numbers": (field("price") + "0.01", 20),
    "arithmetic is exact": (lit(0.1) + 0.2 == 0.3, True),
    "reflected operators": (1 - 2 * field("n") / 4, Decimal("-2.5")),
    "negation": (-field("price"), Decimal("-19.99")),
    "division has ten places": (2 / lit(3), Decimal("0.6666666667")),
    "division by zero": (field("n") / 0, None),
    "null operand": (field("nothing") + 1, None),
    "word operand": (field("word") + 1, FAILS),
    "overflow": (lit(10**37) * field("n") * 100, FAILS),
    "two strings compare as text": (field("price") > "9", False),
    "a string and a number compare by value": (field("price") > 9, True),
    "booleans do not compare": (field("yes") >= 1, FAILS),
    "comparison with null": (field("nothing") < 1, None),
    "equal by value": (field("n") == 7.0, True),
    "not equal across kinds": (field("n") == "7", False),
    "null equals absent": (R.eq("nothing", "missing"), True),
    "null differs from a value": (field("nothing") != 1, True),
    "equal lists": (R.eq("grid[0]", "grid[0]"), True),
    "membership": (field("word").isin(1, "abc"), True),
    "null is no member": (field("nothing").isin(1, None), False),
    "and stops at false": (lit(False) & field("word"), False),
    "and reads on after true": (field("yes") & field("word"), FAILS),
    "or stops at true": (field("yes") | field("word"), True),
    "text as a condition": (~lit("FALSE"), True),
    "coalesce": (R.coalesce("missing", "nothing", "word"), "abc"),
    "coalesce across kinds": (R.coalesce("nothing", "n"), 7),
    "concat": (R.concat("word", "nothing", lit("-"), "n", "yes"), "abc-7true"),
    "concat of nulls": (R.concat("nothing", "missing"), ""),
    "awkward text constant": (lit("it's ${a} \\ `b` _let0"), "it's ${a} \\ `b` _let0"),
    "sum skips nulls": (R.list_sum("items[].price"), 4),
    "sum of strings": (R.list_sum("texts"), Decimal("19.75")),
    "sum of nothing": (R.list_sum("empty"), 0),
    "sum of an absent list": (R.list_sum("missing"), None),
    "sum of a scalar": (R.list_sum("n"), FAILS),
    "sum of lists": (R.list_sum("grid"), FAILS),
    "count includes nulls": (R.list_count("items[].price"), 4),
    "mean skips nulls": (R.list_avg("items[].price"), 2),
    "mean of nothing": (R.list_avg("empty"), None),
    "least by value": (R.list_min("texts"), Decimal("9.25")),
    "greatest by value": (R.list_max("texts"), Decimal("10.5")),
    "error as null": (R.or_null(R.to_int("word")), None),
    "numeric text is text": (R.is_text("price") & ~R.is_text("n"), True),
    "presence": (R.is_present("empty") & ~R.is_present("nothing"), True),
}


@pytest.fixture(scope="module", params=["schemaless", "typed"])
def record(request, spark):
    json_df = spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(RECORD)).alias("text")
    )
    if request.param == "schemaless":
        return parse_records(json_df, "text")
    return json_df.select(inline(array(from_json("text", SCHEMA))))


@pytest.mark.parametrize(("expression", "expected"), CASES.values(), ids=CASES)
def test_expression(record, expression, expected):
    fields = {"value": optional(expression), "outcome": R.outcome(expression)}
    ((value, outcome),) = collect_rows(map_records(record, fields, on_error="NULL"))
    assert (outcome if outcome in (ABSENT, FAILS) else value) == expected


def test_logical_operators_short_circuit_on_null_left_operand(spark):
    pairs = list(product([True, False, None], repeat=2))
    df = spark.createDataFrame(pairs, "a boolean, b boolean")
    fields = {"both": field("a") & field("b"), "either": field("a") | field("b")}
    expected = [(b if a else a, b if a is False else a) for a, b in pairs]
    assert collect_rows(map_records(df, fields)) == expected


def test_high_precision_decimal_division_rounds_once(spark):
    rng = random.Random(1)

    def random_decimal():
        unscaled = rng.randint(-9, 9) * rng.randrange(10 ** rng.randint(1, 17))
        return Decimal(unscaled).scaleb(-4)

    # The first quotient is just below a rounding midpoint, so double rounding would round it up.
    pairs = [(Decimal("4999.9999"), Decimal("99999998000000.0001"))]
    pairs += [(random_decimal(), random_decimal()) for _ in range(2000)]
    df = spark.createDataFrame(pairs, "a decimal(18, 4), b decimal(18, 4)")
    assert collect_last_column(map_records(df, {"q": R.divide("a", "b")})) == [
        quotient(*p) for p in pairs
    ]


def test_expressions_compose_with_spark_columns_and_sql(spark):
    df = spark.sql("SELECT ' 12 ' AS padded, map('k', 1) AS tags")
    fields = {
        "column": R.to_int(trim("padded")) + field("tags.k"),
        "sql": R.sql("length(padded)") * 2,
        "no_key": R.outcome("tags.other"),
    }
    assert collect_rows(map_records(df, fields)) == [(13, 8, ABSENT)]


@pytest.mark.parametrize(
    "path", ["", "a..b", ".a", "a.", "a[x]", "a b", "a[", "sum(a)"]
)
def test_rejects_malformed_field_paths(path):
    with pytest.raises(DefinitionError, match="not a field path"):
        field(path)


def test_rejects_python_boolean_operators():
    with pytest.raises(DefinitionError, match="combine conditions"):
        bool(field("a") > 1)
