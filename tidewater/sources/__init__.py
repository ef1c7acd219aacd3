"""Readers and writers: stored tables, line files, delimited files, text output."""

from tidewater.sources.delimited import read_delimited, read_headerless
from tidewater.sources.sinks import key_value_lines, write_key_value
from tidewater.sources.tables import read_table, table_path
from tidewater.sources.text import read_fields, read_lines

__all__ = [
    "key_value_lines",
    "read_delimited",
    "read_fields",
    "read_headerless",
    "read_lines",
    "read_table",
    "table_path",
    "write_key_value",
]
