"""String column expressions, all JVM-side so they stay inside codegen.

The line formats follow Java conventions: a comma split drops trailing
empty fields, ``trim`` removes every character up to U+0020, and ``\\s``
means the six ASCII whitespace characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters of a Java "\s": space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

INTEGER_PATTERN = "^[+-]?[0-9]+\\z"
DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split on every ``sep`` and drop trailing empty fields.

    ``split`` keeps trailing empty strings, so trailing separators are cut
    first with a plain (non-regex) right trim.
    """
    stripped = F.rtrim(_col(line), F.lit(sep))
    pattern = sep if sep.isalnum() or sep in ",;:\t " else "\\Q" + sep + "\\E"
    return F.split(stripped, pattern, -1)


# Every character from U+0000 to U+0020: what Java's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def control_trim(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends, like Java's trim."""
    return F.trim(_col(c), F.lit(CONTROL_AND_SPACE))


def unicode_strip(c: Column | str) -> Column:
    """Remove Unicode whitespace from both ends, like Python's ``str.strip``."""
    return F.regexp_replace(
        _col(c), "^[\\s\\p{Z}\\x1C-\\x1F\\x85]+|[\\s\\p{Z}\\x1C-\\x1F\\x85]+\\z", "")


def ascii_whitespace_tokens(line: Column | str) -> Column:
    """Tokens of a line split on runs of ASCII whitespace, Java style.

    An empty line gives one empty token, a whitespace-only line none, a
    leading run one empty token first, and a trailing run none.
    """
    c = _col(line)
    ws_run = ASCII_WHITESPACE + "+"
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(c.rlike("^" + ws_run + "\\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(c, ws_run + "\\z", ""), ws_run, -1))
    )


def integer_or_null(c: Column | str, type_name: str = "int") -> Column:
    """Decimal integer text with an optional sign, else NULL (also on overflow)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


def decimal_or_null(c: Column | str) -> Column:
    """Plain decimal number text (no exponent, NaN or infinity), else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
