"""Projection, filtering, profiling and cleaning of tables.

Every function is a narrow transformation (no shuffle) except the profiles,
which are one small grouped aggregate over the table's cells: one scan,
whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    """Names of the text columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating-point columns: both count as missing."""
    c = F.col(name)
    if isinstance(_types(df)[name], FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns; unlike ``DataFrame.drop`` an unknown name is an error."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise KeyError(f"unknown columns: {unknown}")
    return df.drop(*cols)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give column i the i-th name."""
    return df.toDF(*names)


def subset_by_value(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (case- and blank-sensitive)."""
    return df.where(F.col(col) == F.lit(value))


_OPS = {"<": "__lt__", "<=": "__le__", ">": "__gt__", ">=": "__ge__", "==": "__eq__",
        "!=": "__ne__"}


def filter_threshold(df: DataFrame, col: str, op: str, bound) -> DataFrame:
    """Rows with ``col op bound``; a missing value (NULL or NaN) never passes."""
    value = F.col(col)
    if dict(df.dtypes).get(col) in ("float", "double"):
        value = F.nanvl(value, F.lit(None).cast("double"))
    return df.where(getattr(value, _OPS[op])(F.lit(bound)))


def missing_profile(df: DataFrame, table_name: str, sentinel: str = "?") -> DataFrame:
    """Per column: position, missing cells (NULL or NaN), sentinel cells, rows.

    A sentinel is a text cell exactly equal to ``sentinel``; it is not
    missing. Every row becomes one small (column, missing, sentinel) entry
    per column, and one grouped aggregate counts them: a single scan whose
    generated code stays small however wide the table is.
    """
    types = _types(df)
    entries = []
    for i, name in enumerate(df.columns):
        sent = (F.col(name) == sentinel) if isinstance(types[name], T.StringType) \
            else F.lit(False)
        entries.append(F.struct(F.lit(i).alias("position"), F.lit(name).alias("column_name"),
                                is_missing(df, name).alias("m"),
                                F.coalesce(sent, F.lit(False)).alias("s")))
    cells = df.select(F.inline(F.array(*entries)))
    return (cells.groupBy("position", "column_name")
            .agg(F.count_if("m").alias("null_count"), F.count_if("s").alias("sentinel_count"),
                 F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "position", "column_name",
                    "null_count", "sentinel_count", "rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, null_count)``: NULL or NaN cells per column; a sentinel is not missing."""
    return missing_profile(df, "").select("column_name", "null_count")


def sentinel_counts(df: DataFrame, sentinel: str = "?") -> DataFrame:
    """``(column_name, sentinel_count)``: text cells equal to ``sentinel`` per column."""
    return missing_profile(df, "", sentinel).select("column_name", "sentinel_count")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark SQL type name, non-null cells, rows.

    Counted like ``missing_profile``: one entry per cell, one grouped aggregate.
    """
    entries = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f.name).isNotNull().alias("present"))
               for i, f in enumerate(df.schema.fields)]
    cells = df.select(F.inline(F.array(*entries)))
    return (cells.groupBy("position", "column_name", "data_type")
            .agg(F.count_if("present").alias("non_null"), F.count(F.lit(1)).alias("rows")))


def sentinel_to_null(df: DataFrame, sentinel: str = "?",
                     cols: Iterable[str] | None = None) -> DataFrame:
    """Text cells exactly equal to ``sentinel`` become NULL; other types are left alone."""
    text = set(string_columns(df))
    targets = [c for c in (cols if cols is not None else text) if c in text]
    return df.withColumns({c: F.when(F.col(c) != sentinel, F.col(c)) for c in targets})


def drop_incomplete(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a missing value (NULL, or NaN) in any of ``cols``."""
    targets = list(cols) if cols is not None else df.columns
    if not targets:
        return df
    cond = None
    for c in targets:
        ok = ~is_missing(df, c)
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def null_negatives(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Numeric values below zero become NULL; text columns are left alone."""
    targets = list(cols) if cols is not None else numeric_columns(df)
    return df.withColumns({c: F.when(~(F.col(c) < 0), F.col(c)) for c in targets})


def null_below(df: DataFrame, col: str, bound: float) -> DataFrame:
    """Values strictly below ``bound`` become NULL."""
    return df.withColumn(col, F.when(~(F.col(col) < bound), F.col(col)))


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Cast columns; ``strict`` raises on bad text, otherwise it becomes NULL.

    Decimal text is read as a double first, so ``'3.0'`` casts to integer 3.
    """
    def conv(name: str, type_name: str) -> Column:
        c = F.col(name)
        if type_name in ("int", "integer", "bigint", "long", "smallint", "tinyint") and \
                isinstance(_types(df)[name], T.StringType):
            c = c.cast("double") if strict else c.try_cast("double")
        return c.cast(type_name) if strict else c.try_cast(type_name)
    return df.withColumns({n: conv(n, t) for n, t in types.items()})


def fill_missing(df: DataFrame, value, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace NULL with ``value`` cast to each column's own type."""
    targets = list(cols) if cols is not None else df.columns
    types = _types(df)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(types[c]))
                           for c in targets})


def min_max_scale(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """``(x - min) / (max - min)`` over the whole column; NULL when max equals min.

    NaN counts as missing: it stays out of both and its result is NULL.

    Minimum and maximum are scalar subqueries, which the optimizer merges
    into one aggregate.
    """
    value = F.col(col).cast("double")
    value = F.when(~F.isnan(value), value)
    lo = df.select(F.min(value)).scalar()
    hi = df.select(F.max(value)).scalar()
    return df.withColumn(out or col, F.try_divide(value - lo, hi - lo))
