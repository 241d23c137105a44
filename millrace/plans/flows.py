"""Flows: operator pipelines declared in a TOML, JSON or YAML file.

A flow declares its ``inputs`` and ``tasks``. Each task has an ``id``, a ``type`` from
``millrace.plans.tasks`` and that operator's settings. It reads ``from`` one or more inputs or
upstream tasks, defaulting to the previous one. Tasks are chained within a single Spark job. A
task's output is persisted only if it sets ``store`` or has no downstream task, and a resumed run
restarts from those outputs. ``counters = false`` disables a task's counters, which allows
predicate pushdown to the scan.
"""

from __future__ import annotations

import hashlib
import json
import re
import tomllib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from importlib.resources.abc import Traversable
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from millrace.errors import DefinitionError
from millrace.operators.outcomes import Counters
from millrace.plans.tasks import (
    FLAG,
    NAMES,
    TASK_TYPES,
    TEXT,
    TaskType,
    choice,
    list_of,
    of_type,
    parse_settings,
    mapping_of,
)
from millrace.sinks.formats import FORMATS
from millrace.sinks.runs import Run, OutputVersion
from millrace.sources import files
from millrace.sources.record_files import read_record_files

_JSON_SOURCE_SETTINGS = {
    "file_column": TEXT,
    "on_error": choice("FAIL", "SKIP", "KEEP"),
}

# Maps each input format to its reader and the settings it accepts in addition to the path.
INPUT_FORMATS = {
    "PARQUET": (files.read_parquet, {}),
    "LINES": (files.read_lines, {"file_column": TEXT, "order_column": TEXT}),
    "JSON_LINES": (
        files.read_json_lines,
        {**_JSON_SOURCE_SETTINGS, "order_column": TEXT},
    ),
    "JSON_DOCUMENTS": (files.read_json_documents, _JSON_SOURCE_SETTINGS),
    "RECORD_FILES": (read_record_files, {**_JSON_SOURCE_SETTINGS, "position": TEXT}),
}
_STORE_SETTINGS = {
    "format": choice(*FORMATS),
    "compression": TEXT,
    "drop_nulls": FLAG,
    "partition_by": TEXT,
}


@dataclass(frozen=True)
class Input:
    """A file source whose path is relative to the flow's input directory."""

    format: str
    path: str
    options: Mapping[str, Any]

    @classmethod
    def of(cls, definition: Any) -> Input:
        settings = dict(of_type(Mapping)(definition))
        input_format = choice(*INPUT_FORMATS)(settings.pop("format", "PARQUET"))
        options = parse_settings(
            settings, {"path": TEXT}, INPUT_FORMATS[input_format][1]
        )
        return cls(input_format, options.pop("path"), options)

    def read(self, run: Run, input_dir: str) -> DataFrame:
        return INPUT_FORMATS[self.format][0](
            run.spark, f"{input_dir}/{self.path}", **self.options
        )


@dataclass(frozen=True)
class Task:
    """A validated step in a flow.

    Attributes:
        sources: IDs of the inputs and upstream tasks it reads.
        store: Write options for its output, or ``None`` to pass it downstream without persisting.
        counts: Whether row counters are enabled.
    """

    definition: Mapping[str, Any]
    type: TaskType
    sources: list[str]
    arguments: Mapping[str, Any]
    store: Mapping[str, Any] | None
    counts: bool

    @classmethod
    def of(cls, definition: Mapping[str, Any], known_ids: list[str]) -> Task:
        settings = {key: value for key, value in definition.items() if key != "id"}
        task_type = TASK_TYPES.get(str(settings.pop("type", None)))
        if task_type is None:
            type_name = definition.get("type")
            raise DefinitionError(
                f"unknown task type {type_name!r}; use {', '.join(TASK_TYPES)}"
            )
        sources = NAMES(settings.pop("from", known_ids[-1]))
        if unknown := [source for source in sources if source not in known_ids]:
            raise DefinitionError(
                f"{unknown[0]!r} is neither an input nor an earlier task"
            )
        store = settings.pop("store", False)
        if isinstance(store, bool):
            store = {} if store else None
        else:
            store = parse_settings(store, {}, _STORE_SETTINGS)
        counters_enabled = FLAG(settings.pop("counters", True))
        arguments = task_type.arguments(settings, len(sources))
        return cls(definition, task_type, sources, arguments, store, counters_enabled)

    def apply(
        self,
        resolve_source: Callable[[str], DataFrame],
        counters: Counters | None = None,
    ) -> DataFrame:
        source_dfs = [resolve_source(source) for source in self.sources]
        operator_input = source_dfs if self.type.fewest_inputs else source_dfs[0]
        return self.type.operator(operator_input, **self.arguments, counters=counters)


@contextmanager
def _task_error_context(task: str) -> Iterator[None]:
    """Re-raise definition and analysis errors as a ``DefinitionError`` with the task ID."""
    try:
        yield
    except (DefinitionError, AnalysisException) as error:
        raise DefinitionError(f"task {task}: {str(error).splitlines()[0]}") from error


class Flow:
    """A flow definition, fully validated before any data is read."""

    def __init__(self, definition: Mapping[str, Any]):
        required = {"inputs": mapping_of(Input.of), "tasks": list_of(of_type(Mapping))}
        settings = parse_settings(definition, required, {"description": TEXT})
        if not settings["tasks"]:
            raise DefinitionError("a flow needs at least one task")
        self.inputs: dict[str, Input] = settings["inputs"]
        self.tasks: dict[str, Task] = {}
        for task in settings["tasks"]:
            name = task.get("id")
            known_ids = [*self.inputs, *self.tasks]
            if not isinstance(name, str) or not re.fullmatch(r"[A-Za-z][\w-]*", name):
                raise DefinitionError(
                    f"a task id is a word that starts with a letter, not {name!r}"
                )
            if name in known_ids:
                raise DefinitionError(f"the id {name!r} is used twice")
            with _task_error_context(name):
                self.tasks[name] = Task.of(task, known_ids)

    @classmethod
    def load(cls, file: Traversable) -> Flow:
        return cls(read_definition(file))

    def run(self, run: Run, input_dir: str) -> dict[str, OutputVersion]:
        """Run the flow and return the outputs of its leaf tasks in definition order."""

        @cache
        def read_input(name: str) -> DataFrame:
            return self.inputs[name].read(run, input_dir)

        @cache
        def materialize(name: str) -> OutputVersion:
            notes = {"fingerprint": self._fingerprint(name, input_dir)}
            options = self.tasks[name].store or {}
            return run.step(name, lambda: apply_task(name), notes=notes, **options)

        def apply_task(name: str) -> DataFrame:
            task = self.tasks[name]
            return task.apply(
                resolve_source, run.counters(name) if task.counts else None
            )

        def resolve_source(name: str) -> DataFrame:
            if name in self.inputs:
                return read_input(name)
            return (
                apply_task(name)
                if self.tasks[name].store is None
                else materialize(name).read()
            )

        if not run.resume:
            self._rehearse({name: read_input(name).limit(0) for name in self.inputs})
        upstream_ids = {
            source for task in self.tasks.values() for source in task.sources
        }
        return {
            name: materialize(name) for name in self.tasks if name not in upstream_ids
        }

    def _rehearse(self, dfs: dict[str, DataFrame]) -> None:
        """Dry-run every task on empty inputs to catch schema errors."""
        for name, task in self.tasks.items():
            with _task_error_context(name):
                dfs[name] = task.apply(dfs.get)

    def _fingerprint(self, name: str, input_dir: str) -> str:
        """Hash a task's definition and lineage, so a resumed run recomputes it if they change."""
        if name in self.inputs:
            payload = [input_dir, vars(self.inputs[name])]
        else:
            task = self.tasks[name]
            payload = [
                task.definition,
                *(self._fingerprint(source, input_dir) for source in task.sources),
            ]
        return hashlib.sha256(json.dumps(payload, default=str).encode()).hexdigest()


def read_definition(file: Traversable) -> Any:
    """Parse a ``.toml``, ``.json`` or ``.yaml`` file. YAML requires PyYAML."""
    text = file.read_text("utf-8")
    suffix = file.name.rpartition(".")[2]
    if suffix == "toml":
        return tomllib.loads(text)
    if suffix == "json":
        return json.loads(text)
    if suffix not in ("yaml", "yml"):
        raise DefinitionError(f"{file.name} is no .toml, .json or .yaml file")
    try:
        import yaml
    except ImportError:
        raise DefinitionError(
            "reading YAML needs PyYAML; install it or use TOML or JSON"
        ) from None
    return yaml.safe_load(text)
