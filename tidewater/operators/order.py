"""Sorting with positions, and exact-size random splits.

Both avoid a window over the whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

_LOW_BITS = (1 << 33) - 1
# Hash buckets of the exact split: 2^20 of them, so one holds a millionth of the rows.
SPLIT_BUCKET_BITS = 20


def sort_rows(df: DataFrame, by: Sequence[str],
              ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Sort with missing values (NULL or NaN) last in either direction."""
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    floats = {c for c, kind in df.dtypes if kind in ("float", "double")}
    values = [F.nanvl(F.col(c), F.lit(None).cast("double")) if c in floats else F.col(c)
              for c in by]
    keys = [v.asc_nulls_last() if a else v.desc_nulls_last() for v, a in zip(values, asc)]
    return df.orderBy(*keys)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add 1-based positions along ``order`` (a total order over a range-partitioned sort).

    The sort runs once and is written to the checkpoint folder together with
    ``monotonically_increasing_id``, whose high bits are the partition and
    low bits the row's place in it. Row counts per partition (one row per
    partition, so a proven small table) give each partition's offset. A lost
    executor cannot renumber rows, because the numbered sort is stored.
    """
    cols = df.columns
    ranked = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (ranked.join(F.broadcast(offsets), part == F.col("_part"))
            .select(*cols, (F.col("_offset") + (F.col("_mid").bitwiseAND(_LOW_BITS)) + 1)
                    .alias(name)))


def split_hash(id_col: str, seed: int) -> Column:
    """A 60-bit pseudo-random key from ``md5('<seed>:<id>')``, the same in any SQL engine."""
    text = F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def exact_split(df: DataFrame, id_col: str, test_fraction: float = 0.3, seed: int = 1,
                flag: str = "is_test") -> DataFrame:
    """Flag exactly ``ceil(test_fraction * n)`` rows as test, repeatably.

    The size is computed in exact rational arithmetic (0.3 * 100 is 30,
    not the 31 a floating-point ceiling gives). Rows are ranked by
    ``(split_hash, id)``; the first ranks are the test set. The hash's top
    20 bits put rows into about a million even buckets (each holds a
    millionth of the rows, so it stays small at any scale), bucket row
    counts give offsets, and rows are numbered inside their bucket, so the
    global rank needs no single-task sort and does not depend on
    partitioning. The result is written to the checkpoint folder so every
    consumer sees the same split.
    """
    h = split_hash(id_col, seed)
    keyed = df.withColumn("_h", h)
    keyed = keyed.withColumn("_b", F.shiftright("_h", 60 - SPLIT_BUCKET_BITS))
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"))
    within = F.row_number().over(Window.partitionBy("_b").orderBy("_h", id_col))
    ranked = (keyed.join(F.broadcast(offsets), "_b")
              .withColumn("_rank", F.col("_off") + within))
    frac = Fraction(str(test_fraction))
    size = (F.col("_total") * frac.numerator + (frac.denominator - 1)) / frac.denominator
    out = ranked.withColumn(flag, F.col("_rank") <= F.floor(size))
    return materialize(out.drop("_h", "_b", "_off", "_total", "_rank"))


def exact_quantiles(values: DataFrame, keys: Sequence[str], quantiles: Sequence[float],
                    value: str = "v") -> DataFrame:
    """Exact quantiles of ``value`` per group, linearly interpolated at p(n-1).

    Columns: ``keys...``, ``n`` and one ``q<i>`` column per quantile. No task
    holds a whole group: values are first counted per distinct value, the
    counted table is sorted across partitions and written once, each row's
    cumulative count is its partition's offset within the group plus a
    running sum inside the partition, and only the rows covering the wanted
    ranks are kept. Memory per task is bounded by the partition size, even
    for a group with a third of all rows and billions of distinct values.
    """
    keys = list(keys)
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = materialize(counts.orderBy(*keys, value)
                         .withColumn("_mid", F.monotonically_increasing_id()))
    ranked = ranked.withColumn("_part", F.shiftright("_mid", 33))
    running = F.sum("_c").over(Window.partitionBy("_part", *keys).orderBy("_mid"))
    ranked = ranked.withColumn("_run", running)
    totals = ranked.groupBy(*keys, "_part").agg(F.sum("_c").alias("_t"))
    w = Window.partitionBy(*keys).orderBy("_part")
    offsets = totals.select(*keys, "_part", (F.sum("_t").over(w) - F.col("_t")).alias("_off"),
                            F.sum("_t").over(Window.partitionBy(*keys)).alias("n"))
    cum = ranked.join(F.broadcast(offsets), [*keys, "_part"]).withColumn(
        "_end", F.col("_off") + F.col("_run"))
    cum = cum.withColumn("_start", F.col("_end") - F.col("_c"))
    wanted = []
    for i, q in enumerate(quantiles):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        lo = F.floor(pos)
        wanted += [F.struct(F.lit(i).alias("i"), lo.alias("r"), F.lit(0).alias("side")),
                   F.struct(F.lit(i).alias("i"), (lo + 1).alias("r"), F.lit(1).alias("side"))]
    hits = cum.withColumn("_w", F.filter(
        F.array(*wanted), lambda t: (t["r"] >= F.col("_start")) & (t["r"] < F.col("_end"))))
    picked = (hits.where(F.size("_w") > 0)
              .select(*keys, "n", value, F.explode("_w").alias("_t"))
              .select(*keys, "n", F.col("_t.i").alias("_i"), F.col("_t.side").alias("_side"),
                      F.col(value).alias("_v")))
    out = picked.groupBy(*keys, "n").agg(*[
        F.struct(F.max(F.when((F.col("_i") == i) & (F.col("_side") == 0), F.col("_v"))).alias("a"),
                 F.max(F.when((F.col("_i") == i) & (F.col("_side") == 1), F.col("_v"))).alias("b"))
        .alias(f"_q{i}") for i in range(len(quantiles))])
    cols = []
    for i, q in enumerate(quantiles):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        a, b = F.col(f"_q{i}.a"), F.col(f"_q{i}.b")
        cols.append(F.when(frac == 0, a).otherwise(a + frac * (F.coalesce(b, a) - a))
                    .alias(f"q{i}"))
    return out.select(*keys, "n", *cols)
