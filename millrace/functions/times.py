"""SQL builders for timestamps and durations, all independent of the session time zone."""

from __future__ import annotations

from millrace.functions.sqltext import options, quoted, when

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)\z"
_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_ACCESS_LOG_TIME = r"\A\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\z"
_ISO_DURATION = (
    r"(?i)\A([+-]?)P(?=.)(?:([+-]?\d{1,14})D)?(?:T(?=.)(?:([+-]?\d{1,14})H)?"
    r"(?:([+-]?\d{1,14})M)?(?:([+-]?\d{1,14}(?:[.,]\d{0,9})?)S)?)?\z"
)
_DURATION_UNIT_SECONDS = "array(86400BD, 3600BD, 60BD, 1BD)"


def as_utc(timestamp_ntz: str) -> str:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP, interpreting it as UTC."""
    epoch_seconds = (
        f"CAST({timestamp_ntz} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(19, 6))"
    )
    return f"timestamp_seconds({epoch_seconds})"


def truncate_to_milliseconds(timestamp: str) -> str:
    return f"date_trunc('MILLISECOND', {timestamp})"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), 3600))"


def format_iso_instant(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 in UTC, with millisecond precision."""
    return f"btrim(to_json(array({timestamp}), {options({'timeZone': 'UTC'})}), '[\"]')"


def parse_iso_instant(text: str) -> str:
    """Parse an ISO 8601 timestamp with seconds and a zone offset; null for any other input."""
    return when(
        f"{text} RLIKE {quoted(_ISO_INSTANT)}", f"try_cast({text} AS TIMESTAMP)"
    )


def parse_access_log_time(text: str) -> str:
    """Parse a ``dd/Mon/yyyy:HH:mm:ss +hhmm`` timestamp; null for any other input."""
    month = f"CAST(find_in_set(substr({text}, 4, 3), '{_MONTHS}') AS STRING)"
    date = f"concat_ws('-', substr({text}, 8, 4), {month}, substr({text}, 1, 2))"
    iso = f"concat({date}, 'T', substr({text}, 13, 8), substr({text}, 22, 5))"
    return when(
        f"{text} RLIKE {quoted(_ACCESS_LOG_TIME)}", f"try_cast({iso} AS TIMESTAMP)"
    )


def parse_duration(text: str) -> str:
    """Parse an ISO 8601 day-time duration into an interval; null for any other input."""
    parts = (
        f"split(regexp_replace({text}, {quoted(_ISO_DURATION)}, '$2 $3 $4 $5'), ' ')"
    )
    number = "IF(_part = '', 0BD, CAST(replace(_part, ',', '.') AS DECIMAL(23, 9)))"
    part_seconds = f"zip_with({parts}, {_DURATION_UNIT_SECONDS}, (_part, _unit) -> {number} * _unit)"
    add = "(_sum, _term) -> CAST(_sum + _term AS DECIMAL(30, 9))"
    interval = f"try_cast(aggregate({part_seconds}, CAST(0 AS DECIMAL(30, 9)), {add}) AS INTERVAL SECOND)"
    signed_interval = f"{interval} * IF(startswith({text}, '-'), -1, 1)"
    return when(f"{text} RLIKE {quoted(_ISO_DURATION)}", signed_interval)
