"""Column expressions used by the operators; all are built-in Spark functions."""

from userpulse.functions.parsing import (
    epoch_seconds_to_timestamp,
    field_count,
    has_field,
    nth_field,
    split_fields,
    strict_integer,
    strict_log_time,
)
from userpulse.functions.timeutil import (
    floor_div,
    floor_to,
    hour_start,
    micros,
    utc_day,
    whole_seconds_between,
)

__all__ = [
    "epoch_seconds_to_timestamp",
    "field_count",
    "has_field",
    "nth_field",
    "split_fields",
    "strict_integer",
    "strict_log_time",
    "floor_div",
    "floor_to",
    "hour_start",
    "micros",
    "utc_day",
    "whole_seconds_between",
]
