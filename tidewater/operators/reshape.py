"""Merges, unions, transposes, pivots and melts.

All are narrow (no shuffle) except the outer merge, which is one
hash-partitioned join on the shared columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outer_merge(left: DataFrame, right: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Full outer equi-join on ``on`` (default: all shared columns).

    NULL keys match each other, duplicates multiply, and unmatched rows of
    either side keep their own values; each key column is the value of
    whichever side has the row. Planned as a sort-merge or shuffled hash
    join on the keys; null-safe keys are hashed like ordinary ones.
    """
    keys = list(on) if on is not None else [c for c in left.columns if c in right.columns]
    # A marker tells which side a row came from, since keys themselves may be NULL.
    lk = left.withColumn("_lm", F.lit(True)).alias("l")
    rk = right.alias("r")
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    joined = lk.join(rk, cond, "full")
    out = []
    for c in left.columns:
        if c in keys:
            out.append(F.when(F.col("l._lm"), F.col(f"l.{c}")).otherwise(F.col(f"r.{c}")).alias(c))
        else:
            out.append(F.col(f"l.{c}").alias(c))
    out += [F.col(f"r.{c}").alias(c) for c in right.columns if c not in keys]
    return joined.select(*out)


def union_subsets(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name: what an outer merge of disjoint subsets returns."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def transpose(df: DataFrame, id_col: str, cols: Sequence[str] | None = None,
              name: str = "column_name", value: str = "value") -> DataFrame:
    """Every cell becomes a row ``(id, column_name, value as text)``.

    The long form scales with rows; a wide transpose (one column per input
    row) does not. Integers print in plain decimal, doubles as Spark prints
    them (``1.0``), and NULL stays NULL.
    """
    cols = list(cols) if cols is not None else df.columns
    wide = df.select(F.col(id_col).alias("_id"), *[F.col(c).cast("string").alias(c) for c in cols])
    return (wide.unpivot(["_id"], cols, name, value)
            .select(F.col("_id").alias(id_col), name, value))


def transpose_wide(df: DataFrame, id_col: str, ids: Sequence, cols: Sequence[str] | None = None,
                   name: str = "column_name") -> DataFrame:
    """The classic transpose: one row per column, one value column per listed id.

    ``ids`` must be given and bounded, since every id becomes a column;
    naming them up front also spares the pivot its discovery pass. Rows
    whose id is not listed are left out.
    """
    long = transpose(df.where(F.col(id_col).isin(list(ids))), id_col, cols, name)
    return long.groupBy(name).pivot(id_col, list(ids)).agg(F.first("value"))


def pivot_category(df: DataFrame, col: str, categories: Sequence[str],
                   value_col: str | None = None) -> DataFrame:
    """One column per category holding ``value_col`` (default the category) or NULL.

    The row count is unchanged; with the categories given up front there is
    no shuffle and no discovery pass.
    """
    v = F.col(value_col) if value_col else F.col(col)
    return df.withColumns({c: F.when(F.col(col) == c, v) for c in categories})


def melt(df: DataFrame, value_cols: Sequence[str], id_cols: Sequence[str] = (),
         var_name: str = "variable", value_name: str = "value") -> DataFrame:
    """Wide to long: one ``(ids..., variable, value)`` row per value column, NULLs kept."""
    return df.unpivot(list(id_cols), list(value_cols), var_name, value_name)
