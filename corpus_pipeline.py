"""Five-stage pipeline that builds a training data mixture from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
It preserves all input columns, regardless of their names, and returns an empty DataFrame for
empty input. Text is never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.folders import Folder
from millrace.llm import jobs
from millrace.llm.mixing import word_count
from millrace.session import get_checkpoint_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages the identifier was trained on.

    Texts that are null or contain no letters are dropped. A null ``lang`` or id has no effect, and
    duplicate rows are treated alike. If no document has a ``lang`` label, all rows are dropped.
    """
    return jobs.train_language_identifier(docs).keep(
        docs, min_score=jobs.LANGUAGE_THRESHOLD
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold.

    Texts that are null or contain no words are dropped, and duplicate rows are treated alike.
    If there are no training labels, all other rows are kept.
    """
    return jobs.quality_classifier(docs, sf_dir).keep(docs, jobs.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near-duplicates.

    Identical rows count as duplicates, as do all texts that are null or contain no words.
    """
    return jobs.NEAR_DUPLICATES.drop(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    return jobs.build_decontaminator(spark, sf_dir).drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and add a ``copy`` index.

    Null is a separate source, null text has zero words, and duplicate rows count individually.
    """
    return jobs.MIXTURE.mix(docs, word_count())


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing outputs to the checkpoint directory.

    The final output is retained. Intermediate outputs are deleted once it is written.
    """
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    docs = jobs.DOCUMENTS.read(spark, sf_dir)
    with (
        checkpoint_dir.new_subfolder("corpus-stages", keep=False) as staging_dir,
        checkpoint_dir.new_subfolder("corpus", keep=True) as output_dir,
    ):
        for name, stage in STAGES:
            path = ((output_dir if stage is STAGES[-1][1] else staging_dir) / name).path
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
