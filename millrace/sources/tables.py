"""Read Parquet tables from a folder, in batch or as a stream of newly arriving files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.folders import Folder

BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class Table:
    """A table stored at ``<folder>/<name>.parquet``, as a single file or a folder of files.

    Attributes:
        schema: DDL schema string. Required for streaming; avoids a schema inference job in batch.
    """

    name: str
    schema: str | None = None

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.load(f"{folder}/{self.name}.parquet", "parquet", self.schema)

    def stream(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream rows from files as they arrive, processing any backlog in bounded micro-batches."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # By default Spark ignores files a week older than the newest, but late files must be read.
        reader = reader.option("maxFileAge", "36500d")
        location = Folder(spark, folder) / f"{self.name}.parquet"
        # A single file, or a table that does not exist yet, can only be streamed through a glob.
        return reader.parquet(
            location.path if location.exists() else f"{folder}/{{{self.name}.parquet}}"
        )
