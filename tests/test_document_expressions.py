import pytest
from pyspark.errors import PySparkException

from millrace import (
    Counters,
    DefinitionError,
    lit,
    records_from,
    reshape_items,
    reshape_values,
)
from millrace.functions import documents as D
from millrace.functions import lists, objects, strings
from millrace.plans.expressions import document_expression
from tests.support import collect_rows, collect_last_column

DOCUMENT = {
    "name": "Ada",
    "main": "w1",
    "work": ["", "w1", "w2"],
    "Order": [
        {
            "id": "a",
            "Product": [
                {"Price": 34.45, "Quantity": 2},
                {"Price": 21.67, "Quantity": 1},
            ],
        },
        [[{"id": "b", "Product": {"Price": None, "Quantity": 4}}], 5],
    ],
    "title": " Straße \t🙂\nÉté ",
    "mixed": [10, "b", 9, "a", 10.0, None, "b"],
    "person": {"b": None, "a": 1, "name": "Oak"},
    "falsy": [0, "", None, False, [], {}, [[0]]],
}
SELF_REFERENCE = {"current": []}
PRODUCTS = D.reach("Order.Product")

CASES = {
    "lists are flattened at every step": (D.count(PRODUCTS), 3),
    "values of any kind are gathered": (D.gather("Order.id"), ["a", "b"]),
    "sums are in doubles": (
        D.total(D.each(PRODUCTS, D.multiply("Price", "Quantity"))),
        34.45 * 2 + 21.67,
    ),
    "folds": (
        [
            D.minimum(D.gather("Order.Product.Quantity")),
            D.maximum([1, 4]),
            D.average([1, 4]),
        ],
        [1, 4, 2.5],
    ),
    "no match": (D.total(D.gather("Order.nothing")), None),
    "count of no match": (D.count("nothing"), 0),
    "a single value is a list of one": (D.count("name"), 1),
    "arithmetic": (D.subtract(D.add(1, 2), D.divide(1, 4)), 2.75),
    "rounding is half to even": (
        [D.round_even(2.5), D.round_even(0.375, 2)],
        [2, 0.38],
    ),
    "missing text is empty": (D.concat("name", lit(" by "), "brand"), "Ada by "),
    "text of a list": (D.text("work"), '["","w1","w2"]'),
    "join": (D.join("work", "|"), "|w1|w2"),
    "indexes": (
        [D.at("work", 1), D.at("work", -1), D.at("work", 3)],
        ["w1", "w2", None],
    ),
    "predicate against the root": (
        D.where("work", D.all_truthy(D.current(), D.current() != D.root("main"))),
        ["w2"],
    ),
    "append": (D.append("name", D.reverse("work"), "nothing"), ["Ada", "w2", "w1", ""]),
    "built lists stay nested": ([[1], [2, 3]], [[1], [2, 3]]),
    "objects nest": ({"who": {"name": "name", "age": "age"}}, ("Ada", None)),
    "falsy values": (D.each("falsy", D.truthy(D.current())), [False] * 7),
    "truthy values": (
        [D.truthy("work"), D.any_truthy("falsy", lit("0")), D.falsy("falsy")],
        [True] * 3,
    ),
    "the other branch cannot fail": (D.choose("name", 1, D.number("name")), 1),
    "first truthy": (D.first_truthy("nothing", "work[0]", "main"), "w1"),
    "case": (
        [strings.upper("title"), strings.lower("name")],
        [" STRASSE \t🙂\nÉTÉ ", "ada"],
    ),
    "trim": (strings.trim("title"), "Straße 🙂 Été"),
    "length in code points": (strings.length("title"), 15),
    "substrings": (
        [strings.substring("name", 1), strings.substring("name", -9, 2)],
        ["da", "Ad"],
    ),
    "before and after": (
        [
            strings.before("name", "d"),
            strings.after("name", "A"),
            strings.after("name", "x"),
        ],
        ["A", "da", "Ada"],
    ),
    "search": (
        [strings.contains("name", "."), strings.matches("name", "^A.a")],
        [False, True],
    ),
    "replace and split": (
        strings.split(strings.replace("name", "d", ".."), "."),
        ["A", "", "a"],
    ),
    "text of no match": (strings.upper("nothing"), None),
    "a number is no string": (D.or_null(strings.upper("person.a")), None),
    "numeric text": (D.to_number(lit("1e1")), 10.0),
    "sort": (lists.sort("mixed"), [None, "a", "b", "b", 9, 10, 10]),
    "sort keeps ties in order": (
        lists.sort("work", strings.length(D.current()), descending=True),
        ["w1", "w2", ""],
    ),
    "distinct": (lists.distinct("mixed"), [10, "b", 9, "a", None]),
    "group": (lists.group("work", strings.length(D.current())), [[""], ["w1", "w2"]]),
    "flatten": (lists.flatten([[1], [2, 3]]), [1, 2, 3]),
    "the enclosing element": (
        D.each(D.reach("Order"), D.each(D.reach("Product"), D.outer("id"))),
        [["a", "a"], ["b"]],
    ),
    "keys": (objects.keys("person"), ["a", "b", "name"]),
    "lookup": (objects.lookup("person", strings.substring("name", -1)), 1),
    "merge": (
        objects.without(objects.merge({"b": 1, "c": 2}, "name", "person"), "name"),
        {"a": 1, "b": None, "c": 2},
    ),
    "settings in configuration": (
        document_expression(
            {
                "sort": [
                    {"keys": {"without": ["person", "b", "x"]}},
                    SELF_REFERENCE,
                    True,
                ]
            }
        ),
        ["name", "a"],
    ),
}


@pytest.mark.parametrize(("shape", "expected"), CASES.values(), ids=CASES)
def test_expression_returns_expected_value(spark, shape, expected):
    assert collect_last_column(
        reshape_values(records_from(spark, DOCUMENT), shape)
    ) == [expected]


def test_reshape_items_drops_unmatched_documents_and_reshape_values_keeps_them(spark):
    df = records_from(
        spark, [{"title": "a"}, {}, {"title": None}, {"title": ["b", None]}]
    )
    assert collect_last_column(reshape_items(df, "title")) == ["a", None, "b", None]
    assert collect_last_column(reshape_items(df, "title", explode=False)) == [
        "a",
        None,
        ["b", None],
    ]
    assert collect_last_column(reshape_values(df, "title")) == [
        "a",
        None,
        None,
        ["b", None],
    ]


def test_arithmetic_rejects_numeric_strings(spark):
    df = records_from(spark, [{"n": 2}, {"n": "2"}])
    doubled = D.number("n") * 2
    counters = Counters("reshape")
    assert collect_last_column(
        reshape_items(df, doubled, on_error="SKIP", counters=counters)
    ) == [4]
    assert counters.result() == dict(
        processed=2, passed=1, failed=1, dropped=1, emitted=1
    )
    null_on_error_df = reshape_values(
        df, doubled, on_error="NULL", valid_column="valid"
    )
    assert collect_rows(null_on_error_df) == [(True, 4), (False, None)]
    with pytest.raises(PySparkException, match="expected a number"):
        reshape_items(df, doubled).count()


def test_rejects_indexed_document_paths_and_empty_objects():
    with pytest.raises(DefinitionError, match="only keys"):
        D.reach("a[0]")
    with pytest.raises(DefinitionError, match="at least one field"):
        D.record({})
