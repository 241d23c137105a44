"""Jobs that run the corpus operators with production settings on full tables in a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, lit, sha1, sha2, size

from millrace.llm.columns import in_fold
from millrace.llm.decontamination import Decontaminator
from millrace.llm.languages import LanguageIdentifier, fit_language_identifier
from millrace.llm.licenses import scan_licenses
from millrace.llm.likelihood import fit_language_model
from millrace.llm.mixing import Mixture, word_count
from millrace.llm.quality import QualityClassifier, fit_quality_classifier
from millrace.llm.simhash import NearDuplicates
from millrace.llm.urls import apply_url_rules, create_url_rules
from millrace.llm.warc import WarcArchive
from millrace.session import checkpoint_dataframe, get_checkpoint_dir
from millrace.sources.tables import Table

DOCUMENTS = Table("documents")
PAGES = Table("pages")
LABELS = Table("labels")
BENCHMARK = Table("benchmark")

NEAR_DUPLICATES = NearDuplicates(shingle_words=4, max_distance=4)
MIXTURE = Mixture(weights=(3, 1, 2), budget=1.5, max_rate=2)
LANGUAGE_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.3
PASSAGE_WORDS = 10
REVISIT_BYTES = 1000
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set excluded from classifier training."""
    return in_fold("doc_id", folds=5, fold=0)


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on the ``lang`` labels, excluding the holdout set."""
    return fit_language_identifier(docs.where(~_is_held_out()))


def quality_classifier(docs: DataFrame, data: str) -> QualityClassifier:
    """Train a quality classifier on the labels table in ``data``, excluding the holdout set."""
    return fit_quality_classifier(
        docs, LABELS.read(docs.sparkSession, data).where(~_is_held_out())
    )


def build_decontaminator(spark: SparkSession, data: str) -> Decontaminator:
    """Build a decontaminator from the benchmark table in ``data``."""
    return Decontaminator(BENCHMARK.read(spark, data), PASSAGE_WORDS)


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    return NEAR_DUPLICATES.groups(DOCUMENTS.read(spark, data))


def url_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    pages = PAGES.read(spark, data).select("page_id", "url")
    verdicts = apply_url_rules(pages, create_url_rules(spark, URL_RULES))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = DOCUMENTS.read(spark, data)
    predictions = train_language_identifier(docs).identify(docs)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, data: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read it back and return each record's metadata.

    By default the archive is written under the shared checkpoint directory.
    """
    archive = WarcArchive(
        spark, folder or f"{get_checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    )
    records = archive.write(PAGES.read(spark, data), REVISIT_BYTES).read()
    return records.select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Count the words each document contributes to the training mix, including repeats."""
    sizes = DOCUMENTS.read(spark, data).select(
        "doc_id", "source", word_count().alias("size")
    )
    plan = MIXTURE.plan(checkpoint_dataframe(sizes), col("size"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and summarize the matched items."""
    docs = DOCUMENTS.read(spark, data).select("doc_id", "text")
    report = build_decontaminator(spark, data).report(docs)
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_likelihoods(spark: SparkSession, data: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven folds."""
    docs = DOCUMENTS.read(spark, data)
    held_out = in_fold("doc_id", folds=7, fold=2)
    model = fit_language_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's probability of being high quality and flag the holdout set."""
    docs = DOCUMENTS.read(spark, data)
    predictions = quality_classifier(docs, data).classify(docs, QUALITY_THRESHOLD)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, data: str) -> DataFrame:
    """Return the licenses declared in each document, with the position and text of each notice."""
    return scan_licenses(DOCUMENTS.read(spark, data)).select(
        "doc_id", "licenses", "notices"
    )
