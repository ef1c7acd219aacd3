"""Typed rows from the session, play and rating line tables.

Each ``classify_*`` function returns every input line once with its parsed
columns and a ``reason`` that is NULL for accepted lines. The accepted rows
and the quarantine are two filters of that one frame, so a job that writes
both can do it in a single pass (``write_classified``).

Input lines carry ``line_id``, ``file_name``, ``line_no`` and ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.strings import (
    INTEGER_PATTERN,
    control_trim,
    decimal_or_null,
    integer_or_null,
    split_fields,
)
from tidewater.functions.times import parse_utc_timestamp

QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "value", "reason"]

SESSION_COLUMNS = ["line_id", "user_id", "session_id", "login", "logout", "duration_ms"]
PLAY_COLUMNS = ["line_id", "user_id", "track_id", "shared", "radio", "skip"]
RATING_COLUMNS = ["line_id", "user_id", "movie_id", "rating_text", "rating", "rated_at"]


def classify_session_lines(lines: DataFrame) -> DataFrame:
    """Session log lines: at least 8 fields, fields 5 and 7 real UTC times.

    Adds ``user_id`` and ``session_id`` (fields 0 and 1 verbatim), the time
    texts ``login_text`` and ``logout_text``, ``login``, ``logout`` and
    ``duration_ms`` (whole milliseconds, may be zero or negative).
    """
    f = F.col("_f")
    out = lines.withColumn("_f", split_fields("value")).withColumns({
        "user_id": F.get(f, 0),
        "session_id": F.get(f, 1),
        "login_text": F.get(f, 5),
        "logout_text": F.get(f, 7),
    })
    out = out.withColumns({
        "login": parse_utc_timestamp("login_text"),
        "logout": parse_utc_timestamp("logout_text"),
    })
    out = out.withColumns({
        "duration_ms": F.unix_millis("logout") - F.unix_millis("login"),
        "reason": F.when(F.size(f) < 8, "too_few_fields")
        .when(F.col("login").isNull(), "bad_login_time")
        .when(F.col("logout").isNull(), "bad_logout_time"),
    })
    return out.drop("_f")


def classify_play_lines(lines: DataFrame, header_col: str | None = "line_no") -> DataFrame:
    """Play lines: the first line of each file is a header and is dropped.

    The header is the line whose ``header_col`` is 0; pass None when the
    reader has already dropped headers.

    Lines with under 3 fields are rejected. Fields are trimmed of characters
    up to U+0020; ``shared`` is field 2 equal to ``'1'``; ``radio`` and
    ``skip`` are fields 3 and 4 as integers, NULL when absent or not integers.
    """
    f = F.col("_f")
    if header_col:
        lines = lines.where(F.col(header_col) != 0)
    out = lines.withColumn("_f", split_fields("value"))
    t = [control_trim(F.get(f, i)) for i in range(5)]
    out = out.withColumns({
        "user_id": t[0],
        "track_id": t[1],
        "shared": t[2] == "1",
        "radio": integer_or_null(t[3]),
        "skip": integer_or_null(t[4]),
        "_nf": F.size(f),
        "reason": F.when(F.size(f) < 3, "too_few_fields"),
    })
    return out.drop("_f")


def classify_flag_lines(lines: DataFrame, header_col: str | None = "line_no") -> DataFrame:
    """Play lines as ``classify_play_lines``, for jobs that need both flags.

    Lines under 5 fields are rejected too, and so are those whose radio or skip
    is not an integer.
    """
    plays = classify_play_lines(lines, header_col)
    radio, skip = (control_trim(F.get(split_fields("value"), i)) for i in (3, 4))
    return plays.withColumn(
        "reason", F.when(F.size(split_fields("value")) < 5, "too_few_fields")
        .when(~radio.rlike(INTEGER_PATTERN), "bad_radio")
        .when(~skip.rlike(INTEGER_PATTERN), "bad_skip"))


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Rating lines: user, movie and rating text verbatim, at least 3 fields.

    ``rating`` is the trimmed rating text as a number when it is a multiple
    of 0.5 from 0.5 to 5.0, else NULL. ``rated_at`` is field 3 as whole epoch
    seconds, NULL when absent or not an integer.
    """
    f = F.col("_f")
    out = lines.withColumn("_f", split_fields("value"))
    number = decimal_or_null(control_trim(F.get(f, 2)))
    seconds = integer_or_null(F.get(f, 3), "bigint")
    out = out.withColumns({
        "user_id": F.get(f, 0),
        "movie_id": F.get(f, 1),
        "rating_text": F.get(f, 2),
        "rating": F.when(number.between(0.5, 5.0) & (F.floor(number * 2) == number * 2),
                         number),
        "rated_at": F.when(seconds.between(-62135596800, 253402300799),
                           F.timestamp_seconds(seconds)),
        "reason": F.when(F.size(f) < 3, "too_few_fields"),
    })
    return out.drop("_f")


def accepted(classified: DataFrame, columns: list[str]) -> DataFrame:
    """The parsed rows of accepted lines, with ``columns``."""
    return classified.where(F.col("reason").isNull()).select(*columns)


def rejected(classified: DataFrame) -> DataFrame:
    """The quarantine: rejected lines with file, line number, text and reason."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def session_rows(lines: DataFrame) -> DataFrame:
    """The parsed sessions table."""
    return accepted(classify_session_lines(lines), SESSION_COLUMNS)


def play_rows(lines: DataFrame) -> DataFrame:
    """The parsed plays table."""
    return accepted(classify_play_lines(lines), PLAY_COLUMNS)


def rating_rows(lines: DataFrame) -> DataFrame:
    """The parsed ratings table."""
    return accepted(classify_rating_lines(lines), RATING_COLUMNS)


def write_classified(classified: DataFrame, columns: list[str], path: str) -> None:
    """Write accepted rows and the quarantine in one pass.

    The output folder gets ``status=accepted`` and ``status=rejected``
    partitions; accepted rows keep ``columns``, rejected ones the raw line
    with its reason. Fails if the folder exists.
    """
    keep = list(dict.fromkeys(columns + QUARANTINE_COLUMNS))
    (classified
     .withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
     .select(*keep, "status")
     .write.mode("errorifexists").partitionBy("status").parquet(path))
