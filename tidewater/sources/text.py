"""Line files and positional comma fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.strings import control_trim, split_fields


def read_lines(spark: SparkSession, path: str, skip_header: bool = False,
               line_sep: str = "\n") -> DataFrame:
    """One row per line of every file under ``path``: ``file_name``, ``value``.

    Lines end at ``line_sep`` only, so a ``\\r`` in front of it stays part of
    the line. With ``skip_header`` the first line of every file is dropped;
    that uses the CSV reader's per-file header handling with a separator and
    quote that never split a line, so each line stays one whole field (the
    CSV reader also skips blank lines, which no header-led format needs).
    """
    if not skip_header:
        reader = spark.read.option("lineSep", line_sep)
        df = reader.text(path)
    else:
        df = (spark.read.schema("value string")
              .options(sep="\u0001", quote="", escape="", header="true",
                       lineSep=line_sep, ignoreLeadingWhiteSpace="false",
                       ignoreTrailingWhiteSpace="false", mode="PERMISSIVE")
              .csv(path))
    return df.select(F.col("_metadata.file_path").alias("file_name"), "value")


def read_fields(lines: DataFrame, positions: Mapping[str, int], value_col: str = "value",
                min_fields: int = 0, trim: bool = False) -> DataFrame:
    """Pick comma-separated fields by position; drop lines with too few fields.

    Trailing empty fields do not count, as in Java's ``split``. A position past
    the end gives NULL.
    """
    out = lines.withColumn("_fields", split_fields(value_col))
    if min_fields:
        out = out.where(F.size("_fields") >= min_fields)
    picked = {}
    for name, pos in positions.items():
        c = F.get(F.col("_fields"), pos)
        picked[name] = control_trim(c) if trim else c
    return out.withColumns(picked).drop("_fields")
