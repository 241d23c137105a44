"""Exceptions raised on the driver, outside of Spark tasks.

Data errors occur inside tasks and propagate to the caller as Spark exceptions.
"""


class MillraceError(Exception):
    """Base class for all Millrace exceptions."""


class DefinitionError(MillraceError, ValueError):
    """A mapping, pattern, flow or option is invalid, regardless of the input data."""


class PatternError(DefinitionError):
    """A Grok pattern is missing, unknown, circular or not a valid regular expression."""


class LengthMismatchError(MillraceError):
    """Inputs merged by position have different row counts."""


class TiedOrderError(MillraceError):
    """Row positions are ambiguous because multiple rows have the same sort key."""


class ReconciliationError(MillraceError):
    """Stored outputs are inconsistent with each other."""
