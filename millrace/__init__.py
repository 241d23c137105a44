"""Strict record, log and JSON transformations on Spark DataFrames."""

from millrace.errors import (
    DefinitionError,
    LengthMismatchError,
    MillraceError,
    PatternError,
    ReconciliationError,
    TiedOrderError,
)
from millrace.functions.records import field, lit
from millrace.grok.matching import Capture, Grok
from millrace.grok.vocabulary import Vocabulary
from millrace.operators.aggregating import aggregate_records
from millrace.operators.aligning import (
    align_records,
    input_lengths,
    select_records,
    zip_records,
)
from millrace.operators.extracting import (
    decode_lines,
    flag_matches,
    parse_mixed,
    parse_text,
)
from millrace.operators.filtering import filter_records
from millrace.operators.mapping import Field, field_errors, map_records, optional
from millrace.operators.outcomes import Counters
from millrace.operators.parsing import parse_records, split_record_files
from millrace.operators.positions import with_position
from millrace.operators.profiling import profile_fields
from millrace.operators.reshaping import reshape_items, reshape_values
from millrace.operators.routing import Quarantine
from millrace.operators.templates import propose_patterns
from millrace.operators.unnesting import unnest_records
from millrace.plans.flows import Flow
from millrace.session import build_session, time_limit
from millrace.sinks.formats import write_records
from millrace.sinks.runs import Run
from millrace.sources.files import (
    read_json_documents,
    read_json_lines,
    read_lines,
    records_from,
)
from millrace.sources.record_files import read_record_files

__all__ = [
    "Capture",
    "Counters",
    "DefinitionError",
    "Field",
    "Flow",
    "Grok",
    "LengthMismatchError",
    "MillraceError",
    "PatternError",
    "Quarantine",
    "ReconciliationError",
    "Run",
    "TiedOrderError",
    "Vocabulary",
    "aggregate_records",
    "align_records",
    "build_session",
    "decode_lines",
    "field",
    "field_errors",
    "filter_records",
    "flag_matches",
    "input_lengths",
    "lit",
    "map_records",
    "optional",
    "parse_mixed",
    "parse_records",
    "parse_text",
    "profile_fields",
    "propose_patterns",
    "read_json_documents",
    "read_json_lines",
    "read_lines",
    "read_record_files",
    "records_from",
    "reshape_items",
    "reshape_values",
    "select_records",
    "split_record_files",
    "time_limit",
    "unnest_records",
    "with_position",
    "write_records",
    "zip_records",
]
