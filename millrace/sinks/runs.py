"""Versioned job outputs.

Each output has its own directory, and every write creates a new version inside it::

    <output dir>/<name>/v000002-<random>/part-...
    <output dir>/<name>/v000002-<random>/_manifest.json

The manifest is written last and commits the version. As a result, a rerun replaces an output
without duplicating rows, an interrupted run leaves the previous version readable, and a resumed
run can tell which outputs are complete. Versions from earlier runs are never deleted automatically.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.errors import MillraceError
from millrace.folders import Folder
from millrace.operators.outcomes import Counters
from millrace.session import default_settings, get_checkpoint_dir
from millrace.sinks.formats import read_written_records, write_records

log = logging.getLogger(__name__)

MANIFEST_FILE = "_manifest.json"
_VERSION_PATTERN = re.compile(r"v(\d+)-\w+")

# AQE prunes empty stages from the plan, which also drops the counters explaining why they're empty.
_KEEP_EMPTY_STAGES = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
}


@dataclass(frozen=True)
class OutputVersion:
    """A committed version of an output.

    Attributes:
        path: The version directory, readable by any JSON or Parquet reader.
        rows: The number of records written.
        counters: Counter values of the tasks that produced it, keyed by task.
        notes: Custom metadata supplied by the writer.
        beside: The metadata columns; see ``write_records``.
    """

    spark: SparkSession
    path: str
    format: str
    schema: Mapping[str, Any]
    partition_by: str | None
    rows: int
    counters: Mapping[str, Mapping[str, int]]
    notes: Mapping[str, Any]
    beside: Sequence[str] = ()

    def read(self, paths: list[str] | None = None) -> DataFrame:
        """Read this version, or the given paths written with the same format, schema and layout."""
        layout = StructType.fromJson(self.schema), self.partition_by, self.beside
        return read_written_records(
            self.spark, paths or self.path, self.format, *layout
        )


class Run:
    """A single job run, which tracks its outputs and task counters.

    Args:
        output: The output directory. Defaults to a new one under the checkpoint directory.
        resume: Let ``step`` reuse outputs committed by the last run in that directory.
        every: The streaming trigger interval, such as '1 minute'. If set, streams keep polling for
            new input. By default they stop after processing all available data.

    Attributes:
        outputs: The versions this run wrote or resumed from, keyed by output name.
        refusal: The error that made the job reject its entire input, or ``None``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        resume: bool = False,
        every: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(
            spark, output or f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"
        )
        self.resume = resume
        self.every = every
        self.outputs: dict[str, OutputVersion] = {}
        self.refusal: MillraceError | None = None
        self._pending: list[Counters] = []
        self._own_versions: dict[str, Folder] = {}

    def refuse(self, reason: MillraceError, schema: str) -> DataFrame:
        """Record that the job rejected its input and return an empty DataFrame."""
        log.error("the run was refused, and nothing was stored: %s", reason)
        self.refusal = reason
        return self.spark.createDataFrame([], schema)

    def counters(self, task: str) -> Counters:
        """Register counters for a task, to be reported with the first downstream output written."""
        self._pending.append(Counters(task))
        return self._pending[-1]

    def unreported_counters(self) -> dict[str, dict[str, int]]:
        """Return counters not reported with any stored output, once their tasks have executed."""
        return {counters.task: counters.result() for counters in self._pending}

    def store(
        self,
        name: str,
        df: DataFrame,
        format: str = "PARQUET",
        *,
        notes: Mapping[str, Any] | None = None,
        after: OutputVersion | None = None,
        **write_options: Any,
    ) -> OutputVersion:
        """Write a new version of an output; see ``write_records`` for the options.

        Args:
            after: The current version, if known. Passing it avoids listing all versions.
        """
        task_counters = self._take_counters(df)
        write_counters = Counters(name)
        output_dir = self.folder / name
        dir_names = [after.path.rpartition("/")[2]] if after else output_dir.names()
        next_version = (
            max((number for number, _ in _parse_versions(dir_names)), default=0) + 1
        )
        with output_dir.new_subfolder(f"v{next_version:06d}", keep=True) as version_dir:
            observed_df = write_counters.observe(df, {"rows": "count(1)"})
            with default_settings(
                self.spark, _KEEP_EMPTY_STAGES if task_counters else {}
            ):
                write_records(observed_df, version_dir.path, format, **write_options)
            manifest = {
                "format": format,
                "partition_by": write_options.get("partition_by"),
                "beside": list(write_options.get("beside", ())),
                "rows": write_counters.result()["rows"],
                "counters": {
                    counters.task: counters.result() for counters in task_counters
                },
                "notes": dict(notes or {}),
                "schema": df.schema.jsonValue(),
            }
            version_dir.publish_text(MANIFEST_FILE, json.dumps(manifest, indent=1))
        self._own_versions[version_dir.path] = version_dir
        stored = self.outputs[name] = OutputVersion(
            self.spark, version_dir.path, **manifest
        )
        log.info(
            "wrote %d records to %s; counters: %s",
            stored.rows,
            stored.path,
            stored.counters,
        )
        return stored

    def versions(self, name: str) -> list[str]:
        """List the paths of all versions of an output, committed or not, oldest first."""
        output_dir = self.folder / name
        return [
            f"{output_dir.path}/{version}"
            for _, version in sorted(_parse_versions(output_dir.names()))
        ]

    def discard(self, path: str) -> None:
        """Delete a version written by this run. Versions from other runs are ignored."""
        if version_dir := self._own_versions.pop(path, None):
            version_dir.remove()

    def latest(self, name: str) -> OutputVersion | None:
        """Return the latest committed version of an output, or ``None`` if there is none."""
        output_dir = self.folder / name
        for _, version in sorted(_parse_versions(output_dir.names()), reverse=True):
            if manifest := output_dir.read_text(f"{version}/{MANIFEST_FILE}"):
                return OutputVersion(
                    self.spark, f"{output_dir.path}/{version}", **json.loads(manifest)
                )
        return None

    def step(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        format: str = "PARQUET",
        *,
        notes: Mapping[str, Any] | None = None,
        **write_options: Any,
    ) -> OutputVersion:
        """Build and write an output, or reuse one the resumed run committed with the same notes."""
        notes = {**(notes or {}), "attempt": self._attempt}
        stored = self.latest(name) if self.resume else None
        if stored and stored.notes == notes:
            log.info("resuming from %s", stored.path)
            self.outputs[name] = stored
            return stored
        return self.store(name, build_df(), format, notes=notes, **write_options)

    @contextmanager
    def scratch(self) -> Iterator[Run]:
        """Yield a run for temporary outputs, which are deleted on exit even if the block fails."""
        with self.folder.new_subfolder("scratch", keep=False) as scratch_dir:
            yield Run(self.spark, scratch_dir.path)

    @cached_property
    def _attempt(self) -> int:
        """The attempt number. A resumed run reuses the latest, so it ignores earlier attempts."""
        attempts_dir = self.folder / "_attempts"
        last_attempt = max(
            map(int, filter(str.isdigit, attempts_dir.names())), default=0
        )
        if self.resume and last_attempt:
            return last_attempt
        attempts_dir.publish_text(str(last_attempt + 1), "")
        return last_attempt + 1

    def _take_counters(self, df: DataFrame) -> list[Counters]:
        """Remove and return the pending counters that appear in the DataFrame's analyzed plan."""
        plan = df._jdf.queryExecution().analyzed().toString() if self._pending else ""
        matched = [counters for counters in self._pending if counters.occur_in(plan)]
        self._pending = [
            counters for counters in self._pending if counters not in matched
        ]
        return matched


def _parse_versions(names: Sequence[str]) -> list[tuple[int, str]]:
    matches = filter(None, map(_VERSION_PATTERN.fullmatch, names))
    return [(int(match.group(1)), match.group()) for match in matches]
