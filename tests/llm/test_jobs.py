"""Test the corpus jobs against the sample tables."""

import subprocess
import sys
import zlib

import duckdb
import pytest
from pyspark.core import rdd

from millrace.llm import jobs, statements
from tests.llm.support import whitespace_tokens
from tests.support import assert_rows

SCHEMAS = {
    jobs.near_duplicate_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    jobs.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    jobs.archived_pages: "page_id:bigint,payload_bytes:bigint,payload_digest:string,"
    "record_type:string,refers_to:bigint",
    jobs.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,"
    "source:string,copies:int",
    jobs.benchmark_overlap: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    jobs.document_likelihoods: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    jobs.document_quality: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.document_licenses: "doc_id:bigint,licenses:array<string>,notices:array<struct<"
    "license:string,start:bigint,end:bigint,bytes_saved:int,"
    "missing:array<string>,added:array<string>>>",
}


@pytest.fixture(scope="module")
def task_code(tmp_path_factory):
    """Create a folder for the pickled functions that the jobs send to executors."""
    return tmp_path_factory.mktemp("task-code")


@pytest.fixture(scope="module")
def results(spark, sample, task_code):
    class RecordingSerializer(rdd.CloudPickleSerializer):
        def dumps(self, command):
            pickled = super().dumps(command)
            (task_code / str(zlib.crc32(pickled))).write_bytes(pickled)
            return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(rdd, "CloudPickleSerializer", RecordingSerializer)
        return {job: job(spark, sample.folder) for job in SCHEMAS}


def test_job_output_schemas(results):
    actual = {job: df.schema.simpleString() for job, df in results.items()}
    assert actual == {job: f"struct<{columns}>" for job, columns in SCHEMAS.items()}


def test_task_functions_unpickle_without_library(results, task_code):
    script = "import pickle, sys; sys.modules['millrace'] = None\n"
    script += "for name in sys.argv[1:]: pickle.load(open(name, 'rb'))"
    files = list(task_code.iterdir())
    assert len(files) > 10
    subprocess.run([sys.executable, "-c", script, *files], check=True)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.url_verdicts, statements.URL_VERDICTS),
        (jobs.archived_pages, statements.ARCHIVED_PAGES),
        (jobs.benchmark_overlap, statements.BENCHMARK_OVERLAP),
    ],
    ids=["urls", "archive", "overlap"],
)
def test_job_matches_reference_sql(sample, results, job, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{sample.folder}/{table}.parquet'"
            )
        assert_rows(results[job], conn.sql(statement).fetchall())


@pytest.mark.parametrize(
    ("job", "table", "truth", "guess"),
    [
        (jobs.document_languages, "documents", "lang", "lang_pred"),
        (jobs.document_quality, "labels", "quality", "predicted"),
    ],
)
def test_classifier_accuracy_on_held_out_split(
    sample, results, job, table, truth, guess
):
    predictions = {row.doc_id: row for row in results[job].collect()}
    assert len(predictions) == len(sample["documents"])
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [row for row in sample[table] if predictions[row["doc_id"]].held_out]
    assert sum(
        predictions[row["doc_id"]][guess] == row[truth] for row in held_out
    ) >= 0.9 * len(held_out)


def test_language_model_outperforms_count_baseline_on_held_out_split(sample, results):
    rows = results[jobs.document_likelihoods].collect()
    held_out = [row for row in rows if row.held_out]
    token_counts = {
        doc["doc_id"]: len(whitespace_tokens(doc["text"])) + 1
        for doc in sample["documents"]
    }
    train_tokens = sum(
        count
        for doc_id, count in token_counts.items()
        if zlib.crc32(b"%d" % doc_id) % 7 != 2
    )
    assert {row.doc_id: row.n_tokens for row in rows} == token_counts
    assert {row.train_tokens for row in rows} == {train_tokens}
    assert sum(row.base_score for row in held_out) < sum(row.score for row in held_out)


def test_detects_sample_licenses_without_false_positives(sample, results):
    license_lines = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    expected = [
        (
            doc["doc_id"],
            [name for name, line in license_lines.items() if line in doc["text"]],
        )
        for doc in sample["documents"]
    ]
    assert any(names for _, names in expected)
    assert_rows(results[jobs.document_licenses].drop("notices"), expected)
