"""Column expressions used by the operators: text tidying, strict casts,
JSON checks, slot arithmetic and exact money sums.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from lakegate.functions.text import (
    amount_or_null,
    bad_value,
    date_or_null,
    is_json_object,
    timestamp_or_null,
    tidy,
)
from lakegate.functions.time import (
    slot_calendar,
    slot_hour,
    slot_start,
    whole_seconds_between,
)

__all__ = [
    "amount_or_null",
    "bad_value",
    "date_or_null",
    "is_json_object",
    "slot_calendar",
    "slot_hour",
    "slot_start",
    "tidy",
    "timestamp_or_null",
    "whole_seconds_between",
]
