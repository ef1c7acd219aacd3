"""Key-value text output, the format the batch text jobs write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_value_lines(df: DataFrame, key: str | Column, value: str | Column,
                    order: Sequence[str | Column] | None = None) -> DataFrame:
    """``key<TAB>value`` lines (a NULL value becomes empty), sorted by ``order``.

    The default order is the key in UTF-8 byte order, which is Spark's string
    order. Sorting is a range-partitioned sort, so part files come out in
    order and no single task holds all lines.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    line = F.concat_ws("\t", k.cast("string"), F.coalesce(v.cast("string"), F.lit("")))
    return df.orderBy(*(order or [k])).select(line.alias("value"))


def write_key_value(df: DataFrame, path: str, key: str | Column, value: str | Column,
                    order: Sequence[str | Column] | None = None) -> None:
    """Write ``key<TAB>value`` text lines; fails if ``path`` already exists."""
    key_value_lines(df, key, value, order).write.mode("errorifexists").text(path)
