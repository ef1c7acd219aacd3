"""Column expressions shared by the jobs."""

from tidewater.functions.strings import (
    ascii_whitespace_tokens,
    control_trim,
    decimal_or_null,
    integer_or_null,
    split_fields,
    unicode_strip,
)
from tidewater.functions.times import parse_utc_timestamp

__all__ = [
    "ascii_whitespace_tokens",
    "control_trim",
    "decimal_or_null",
    "integer_or_null",
    "parse_utc_timestamp",
    "split_fields",
    "unicode_strip",
]
