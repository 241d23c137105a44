import corpus_pipeline
from millrace.folders import Folder
from millrace.session import get_checkpoint_dir
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    generate_prose,
    write_rows,
)
from tests.support import collect_rows

EXTRA_COLUMNS = [name for name in CONFLICTING_COLUMNS if name != "copy"]
TEXT_COLUMNS = ["text", "lang", "source", *EXTRA_COLUMNS]
SCHEMAS = {
    "documents": ", ".join(
        ["doc_id long", *(f"{name} string" for name in TEXT_COLUMNS)]
    ),
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}
LANGUAGES = ["north", "south"]


def run(spark, input_dir, **tables):
    for name, schema in SCHEMAS.items():
        write_rows(input_dir, name, tables.get(name, []), schema)
    return corpus_pipeline.run(spark, str(input_dir))


def test_pipeline_removes_low_quality_duplicate_and_contaminated_documents(
    spark, tmp_path
):
    question = generate_prose(-1, 20)
    clean = {
        n: generate_prose(n, 30_000 if n == 2 else 60 + 5 * n, LANGUAGES[n % 2])
        for n in range(80)
    }
    low_quality = {
        n: " | ".join(generate_prose(n, n, LANGUAGES[n % 2]).split())
        for n in range(100, 130)
    }
    duplicate_or_contaminated = {
        200: clean[0],
        202: f"{clean[2]} Thun.",
        204: f"{generate_prose(204, 99)} {question}",
    }
    rows = [
        (n, text, LANGUAGES[n % 2])
        for n, text in (clean | low_quality | duplicate_or_contaminated).items()
    ]
    rows += [
        rows[4],
        *((*row, None) for row in EDGE_CASE_DOCUMENTS[:4]),
        (None, generate_prose(-2, 99), None),
    ]

    mixed_df = run(
        spark,
        tmp_path,
        documents=[(*row, None, *["own"] * len(EXTRA_COLUMNS)) for row in rows],
        labels=[(n, int(n in clean)) for n in clean | low_quality if n % 3],
        benchmark=[(1, question)],
    )
    copy_counts = dict(collect_rows(mixed_df.groupBy("doc_id").count()))
    assert copy_counts.keys() == {*clean, None} and set(copy_counts.values()) == {1, 2}
    assert mixed_df.columns == ["doc_id", *TEXT_COLUMNS, "copy"]
    assert collect_rows(mixed_df.select(*EXTRA_COLUMNS).distinct()) == [
        ("own",) * len(EXTRA_COLUMNS)
    ]
    assert not [
        name
        for name in Folder(spark, get_checkpoint_dir(spark)).names()
        if "stages" in name
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert collect_rows(run(spark, tmp_path)) == []
