"""A table of sessions by login day that log files are delivered to, late or repeatedly.

The archive holds three tables under its path. ``sessions`` and ``rejects`` keep
what each delivery brought, and ``files`` tells which delivery brought a file
last. Only rows of that delivery count. Nothing is rewritten or deleted, and a
delivery counts once its files are listed, which is its last step: one that fails
midway changes nothing and can be repeated. One delivery at a time may run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import logs

_FILES = "file_name string, number long, delivery string"
_SESSIONS = ("line_id long, file_name string, user_id string, session_id string, login timestamp, "
             "logout timestamp, duration_ms long, day date, delivery string")
_REJECTS = ("line_id long, file_name string, line_no long, value string, reason string, "
            "delivery string")


def create_archive(spark: SparkSession, path: str) -> None:
    """Create an empty archive; fails if there is one."""
    for name, schema, parts in (("files", _FILES, []), ("sessions", _SESSIONS, ["day", "delivery"]),
                                ("rejects", _REJECTS, ["delivery"])):
        spark.createDataFrame([], schema).write.mode("errorifexists").partitionBy(*parts).parquet(
            f"{path}/{name}")


def deliver(spark: SparkSession, path: str, lines: DataFrame) -> None:
    """Add whole log files; a file that was delivered before is replaced.

    ``lines`` has line_id, file_name, line_no and value. Sessions are stored by
    the UTC day of their login, invalid lines with the reason.
    """
    delivery = F.lit(f"d{uuid.uuid4().hex}").alias("delivery")
    parsed = logs.classify_session_lines(lines)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("login") / 86_400).cast("int"))
    sessions = logs.accepted(parsed, ["file_name", *logs.SESSION_COLUMNS]).select(
        "*", day.alias("day"), delivery)
    # Rows of a day come together in few files, and a large day is still split.
    sessions.hint("rebalance", "day").write.mode("append").partitionBy("day", "delivery").parquet(
        f"{path}/sessions")
    logs.rejected(parsed).select("*", delivery).write.mode("append").partitionBy("delivery").parquet(
        f"{path}/rejects")
    last = spark.read.schema(_FILES).parquet(f"{path}/files").agg(F.max("number")).first()[0] or 0
    lines.select("file_name", F.lit(last + 1).cast("long").alias("number"), delivery).distinct() \
        .write.mode("append").parquet(f"{path}/files")


def _current(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    latest = spark.read.schema(_FILES).parquet(f"{path}/files").groupBy("file_name").agg(
        F.max_by("delivery", "number").alias("delivery"))
    rows = spark.read.schema(schema).parquet(f"{path}/{name}")
    return rows.join(latest, ["file_name", "delivery"], "left_semi").drop("delivery")


def archived_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The sessions of every file as last delivered; a filter on ``day`` reads only its folders."""
    return _current(spark, path, "sessions", _SESSIONS)


def archived_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The invalid lines of every file as last delivered, with the reason."""
    return _current(spark, path, "rejects", _REJECTS)


def sessions_by_day(sessions: DataFrame) -> DataFrame:
    """Per login day: sessions, distinct users and the files that they came in."""
    return sessions.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("file_name").alias("files"))
