"""Validation verdicts for captured files and the exit codes that report them to a scheduler."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

from loadcurve.functions.logic import case_when

OK = "ok"
RETRY = "retry"  # Not yet available or incomplete: a later attempt may succeed.
SKIP = "skip"  # Permanently unavailable: continue without it.
HALT = "halt"  # Unexpected format or content: requires manual investigation.

# Exit codes from sysexits.h.
EXIT_OK = 0
EXIT_REFUSED = 64
EXIT_SCHEMA_CHANGED = 65
EXIT_OPEN_GAPS = 66
EXIT_UNAVAILABLE = 69
EXIT_FAILED = 70
EXIT_RETRY = 75
EXIT_BAD_CONFIG = 78

_EXIT_CODES_BY_SEVERITY = (
    EXIT_OK,
    EXIT_UNAVAILABLE,
    EXIT_RETRY,
    EXIT_SCHEMA_CHANGED,
    EXIT_FAILED,
)

_RETRY_REASONS = ("unpublished", "http", "pending")
_SKIP_REASONS = ("expired", "unavailable")

# Reasons that indicate an upstream schema change in daily, monthly and weather files, respectively.
_SCHEMA_CHANGE_REASONS = (
    *("header", "unit", "row", "count"),
    *("columns", "timestamp"),
    *("hourly", "keys", "lengths"),
)


def verdict_for(reason: Column) -> Column:
    """Map a reason to its verdict. Any reason not known to be harmless maps to ``HALT``."""
    return case_when(
        (reason == OK, OK),
        (reason.isin(*_RETRY_REASONS), RETRY),
        (reason.isin(*_SKIP_REASONS), SKIP),
        otherwise=HALT,
    )


def exit_code_for(verdict: Column, reason: Column) -> Column:
    return case_when(
        (verdict == OK, EXIT_OK),
        (verdict == RETRY, EXIT_RETRY),
        (verdict == SKIP, EXIT_UNAVAILABLE),
        (reason.isin(*_SCHEMA_CHANGE_REASONS), EXIT_SCHEMA_CHANGED),
        otherwise=EXIT_FAILED,
    )


def worst_exit_code(codes: Iterable[int]) -> int:
    """Return the most severe exit code of a multi-file run: halt, then retry, then skip."""
    return max(codes, key=_EXIT_CODES_BY_SEVERITY.index, default=EXIT_OK)


def is_accepted() -> Column:
    return col("verdict") == OK
