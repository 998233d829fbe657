"""Column expressions shared by the jobs."""

from layerwise.functions.numbers import nan_to_null, round_half_away, rounded_mean, safe_ratio
from layerwise.functions.names import snake_case, snake_case_column
from layerwise.functions.timestamps import DATE_PREFIX_PATTERN, parse_local_timestamp
from layerwise.functions.types import column_kind

__all__ = [
    "nan_to_null", "round_half_away", "rounded_mean", "safe_ratio",
    "snake_case", "snake_case_column",
    "DATE_PREFIX_PATTERN", "parse_local_timestamp",
    "column_kind",
]
