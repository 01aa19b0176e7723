"""Column expressions shared by every job."""

from jobwatch.functions.ids import norm_id
from jobwatch.functions.ranking import number_rows
from jobwatch.functions.timecols import (
    add_seconds,
    packed_ended,
    packed_seconds,
    packed_seconds_minute,
    packed_start,
    packed_valid,
    seconds_between,
    ts_lit,
    whole_seconds,
)

__all__ = [
    "add_seconds", "norm_id", "number_rows", "packed_ended", "packed_seconds",
    "packed_seconds_minute", "packed_start", "packed_valid", "seconds_between", "ts_lit", "whole_seconds",
]
