"""Distribution summaries: correlations, histograms, box plots, means and intervals.

These are the statistics that charts draw, returned as tables. Each reads
its input once or twice (a pass for ranges or quartiles, then a pass for
counts); the small per-histogram or per-group tables in between are joined
back by broadcast, since their size is bounded by columns times groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.order import exact_quantiles
from tidewater.session import ship_package

ship_package()


def clean_double(c: str | Column) -> Column:
    """Cast to double and turn NaN into NULL, so that both read as missing."""
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(~F.isnan(x), x)


def long_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
                name: str = "column_name", value: str = "v") -> DataFrame:
    """Unpivot ``cols`` to ``(keys..., name, value)`` as doubles, missing values dropped."""
    wide = df.select(*keys, *[clean_double(c).alias(c) for c in cols])
    return (wide.unpivot(list(keys), list(cols), name, value)
            .where(F.col(value).isNotNull()))


# ------------------------------------------------------------ correlation

def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair: ``(col_a, col_b, corr)``.

    Each row is expanded into one ``(pair, x, y)`` entry per column pair of
    the upper triangle, and one grouped aggregate computes the covariance and
    both variances of every pair over the rows where both values exist
    (pairwise-complete). Partial aggregation leaves one row per pair and
    task, so the shuffle is tiny whatever the row count, and the generated
    code stays small however many columns there are. ``corr`` is NULL when
    either column is constant over the pair's rows; the diagonal of a
    non-constant column is exactly 1.
    """
    cols = list(cols)
    x = df.select(*[clean_double(c).alias(c) for c in cols])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    entries = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                                 F.col(cols[i]).alias("x"), F.col(cols[j]).alias("y"))
                        for i, j in pairs])
    long = x.select(F.inline(entries)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = long.groupBy("i", "j").agg(F.covar_samp("x", "y").alias("cov"),
                                       F.var_samp("x").alias("vx"),
                                       F.var_samp("y").alias("vy"))
    corr = (F.when(F.col("i") == F.col("j"), F.when(F.col("vx") > 0, F.lit(1.0)))
            .when((F.col("vx") > 0) & (F.col("vy") > 0),
                  F.col("cov") / F.sqrt(F.col("vx") * F.col("vy"))))
    sym = stats.select("i", "j", corr.alias("corr")).select(
        F.explode(F.array(F.struct(F.col("i").alias("a"), F.col("j").alias("b"), "corr"),
                          F.struct(F.col("j").alias("a"), F.col("i").alias("b"), "corr")))
        .alias("p")).select("p.*").distinct()
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(a, b, ca, cb) for a, ca in enumerate(cols) for b, cb in enumerate(cols)],
        "a int, b int, col_a string, col_b string")
    return (grid.join(F.broadcast(sym), ["a", "b"], "left")
            .select("col_a", "col_b", F.col("corr").cast("double").alias("corr")))


# ------------------------------------------------------------- histograms

def bin_edge(lo: Column, hi: Column, i: Column | int, bins: int) -> Column:
    """Edge i of ``bins`` equal-width bins: ``lo + i (hi - lo) / bins``."""
    i = F.lit(i) if isinstance(i, int) else i
    return lo + i * (hi - lo) / bins


def _range_cols(lo_raw: Column, hi_raw: Column) -> tuple[Column, Column]:
    same = lo_raw == hi_raw
    return (F.when(same, lo_raw - 0.5).otherwise(lo_raw),
            F.when(same, hi_raw + 0.5).otherwise(hi_raw))


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """The 1-based bin of ``v``: ``edge(i-1) <= v < edge(i)``, the last bin closed.

    A first guess from the scaled value is corrected by one step against the
    very edges reported, so a value on an edge always lands where the edge
    says, whatever the rounding of the division.
    """
    guess = F.least(F.greatest(F.floor((v - lo) * bins / (hi - lo)) + 1, F.lit(1)),
                    F.lit(bins)).cast("int")
    lower = bin_edge(lo, hi, guess - 1, bins)
    upper = bin_edge(lo, hi, guess, bins)
    return (F.when((v < lower) & (guess > 1), guess - 1)
            .when((v >= upper) & (guess < bins), guess + 1)
            .otherwise(guess))


def _join_small(big: DataFrame, small: DataFrame, on: list[str], bounded: bool) -> DataFrame:
    return big.join(F.broadcast(small) if bounded else small, on)


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10,
              by: Sequence[str] = (), bounded_groups: bool | None = None) -> DataFrame:
    """Equal-width histograms of each column, per group of ``by``.

    Columns: ``by...``, ``column_name``, ``bin``, ``lower``, ``upper``,
    ``count``. Each histogram spans the min and max of its own non-missing
    values (value +/- 0.5 for a constant), keeps empty bins, and skips NULL
    and NaN. Without groups the range table has one row per column and is
    broadcast; with groups it is broadcast when the caller vouches that the
    groups are few, else joined adaptively.
    """
    keys = list(by) + ["column_name"]
    vals = long_values(df, cols, by)
    ranges = vals.groupBy(*keys).agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0"))
    lo, hi = _range_cols(F.col("_lo0"), F.col("_hi0"))
    ranges = ranges.select(*keys, lo.alias("_lo"), hi.alias("_hi"))
    small = bounded_groups if bounded_groups is not None else not by
    binned = _join_small(vals, ranges, keys, small).select(
        *keys, bin_index(F.col("v"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(*keys, "_lo", "_hi",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(*keys, "bin",
                       bin_edge(F.col("_lo"), F.col("_hi"), F.col("bin") - 1, bins).alias("lower"),
                       bin_edge(F.col("_lo"), F.col("_hi"), F.col("bin"), bins).alias("upper"))
    return (grid.join(counts, keys + ["bin"], "left")
            .select(*keys, "bin", "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def histogram_2d(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """Counts on a ``bins`` x ``bins`` grid over rows where both values exist.

    Each axis spans its own range over those rows. All cells are returned,
    empty ones with count 0. Ranges are scalar subqueries merged into one
    aggregate by the optimizer.
    """
    pts = df.select(clean_double(x).alias("x"), clean_double(y).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    xlo, xhi = _range_cols(pts.select(F.min("x")).scalar(), pts.select(F.max("x")).scalar())
    ylo, yhi = _range_cols(pts.select(F.min("y")).scalar(), pts.select(F.max("y")).scalar())
    counts = pts.select(bin_index(F.col("x"), xlo, xhi, bins).alias("x_bin"),
                        bin_index(F.col("y"), ylo, yhi, bins).alias("y_bin")).groupBy(
        "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count"))
    seq = F.sequence(F.lit(1), F.lit(bins))
    grid = (df.sparkSession.range(1).select(F.explode(seq).alias("x_bin"))
            .select("x_bin", F.explode(seq).alias("y_bin")))
    return (grid.join(counts, ["x_bin", "y_bin"], "left")
            .select("x_bin", "y_bin",
                    bin_edge(xlo, xhi, F.col("x_bin") - 1, bins).alias("x_lower"),
                    bin_edge(xlo, xhi, F.col("x_bin"), bins).alias("x_upper"),
                    bin_edge(ylo, yhi, F.col("y_bin") - 1, bins).alias("y_lower"),
                    bin_edge(ylo, yhi, F.col("y_bin"), bins).alias("y_upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


# -------------------------------------------------------------- box plots

def box_stats(values: DataFrame, keys: Sequence[str], whis: float = 1.5,
              approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Quartiles, whiskers and outlier counts of ``v`` per ``keys``.

    ``values`` holds ``keys...`` and a non-missing double ``v``. Quartiles
    interpolate linearly at position p(n-1). Exact quartiles come from
    ``order.exact_quantiles``, which works in bounded memory at any size.
    ``approx`` uses a mergeable sketch whose rank error is at most n/accuracy.
    Whiskers are the extreme values within ``whis`` IQR of the box; outliers
    are the values beyond them.
    """
    keys = list(keys)
    qs = [0.25, 0.5, 0.75]
    if approx:
        quart = values.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("v", qs, accuracy).alias("_q")).select(
            *keys, "n", *[F.col("_q")[i].cast("double").alias(name)
                          for i, name in enumerate(("q1", "median", "q3"))])
    else:
        quart = exact_quantiles(values, keys, qs).toDF(*keys, "n", "q1", "median", "q3")
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(*keys, (F.col("q1") - whis * iqr).alias("_lo"),
                          (F.col("q3") + whis * iqr).alias("_hi"))
    v = F.col("v")
    whiskers = values.join(F.broadcast(fences), keys).groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"))
    return quart.join(whiskers, keys).select(
        *keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def box_outliers(values: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``values`` outside the whiskers of their group in ``stats``."""
    keys = list(keys)
    w = stats.select(*keys, "whisker_low", "whisker_high")
    return (values.join(F.broadcast(w), keys)
            .where((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high")))
            .drop("whisker_low", "whisker_high"))


# --------------------------------------------------- means and intervals

def group_mean_ci(df: DataFrame, by: str, measures: Mapping[str, Column],
                  z: float = 1.96) -> DataFrame:
    """Per measure and non-NULL group: n, mean and mean -/+ z standard errors.

    ``measures`` maps a measure name to its value expression. The interval
    uses the sample standard deviation and is NULL for a single value.
    """
    names = list(measures)
    wide = df.select(clean_double(by).alias(by),
                     *[clean_double(e).alias(n) for n, e in measures.items()])
    long = (wide.where(F.col(by).isNotNull())
            .unpivot([by], names, "measure", "v").where(F.col("v").isNotNull()))
    agg = long.groupBy("measure", by).agg(F.count(F.lit(1)).alias("n"),
                                          F.avg("v").alias("mean"),
                                          F.stddev_samp("v").alias("_sd"))
    half = z * F.col("_sd") / F.sqrt(F.col("n"))
    return agg.select("measure", by, "n", "mean", (F.col("mean") - half).alias("ci_low"),
                      (F.col("mean") + half).alias("ci_high"))


def _uniform(seed: int, *cols: Column, salt: int = 0) -> Column:
    """A repeatable uniform number in [0, 1) from a hash of the seed and columns."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols).bitwiseAND((1 << 53) - 1)
    return h / float(1 << 53)


EXACT_POISSON_LIMIT = 30


@F.pandas_udf(T.DoubleType())
def _poisson_draw(u: pd.Series, u2: pd.Series, m: pd.Series) -> pd.Series:
    uu, vv, mm = u.to_numpy(float), u2.to_numpy(float), m.to_numpy(float)
    out = np.empty(len(mm))
    small = mm <= EXACT_POISSON_LIMIT
    ms, us = mm[small], uu[small]
    k = np.zeros(len(ms))
    p = np.exp(-ms)
    c = p.copy()
    while True:
        step = c <= us
        if not step.any():
            break
        k += step
        p = np.where(step, p * ms / np.maximum(k, 1), p)
        c = np.where(step, c + p, c)
    out[small] = k
    big = ~small
    z = np.sqrt(-2.0 * np.log(np.maximum(uu[big], 1e-300))) * np.cos(2.0 * np.pi * vv[big])
    out[big] = np.maximum(0.0, np.round(mm[big] + np.sqrt(mm[big]) * z))
    return pd.Series(out)


def poisson_draw(u: Column, u2: Column, m: Column) -> Column:
    """A Poisson(m) draw from uniforms ``u`` and ``u2``, vectorised over Arrow batches.

    Up to ``EXACT_POISSON_LIMIT`` the distribution function is inverted
    exactly (the smallest k whose cumulative probability exceeds ``u``);
    above it, the normal approximation N(m, m) from a Box-Muller draw is
    rounded to the nearest count, never below zero.
    """
    return _poisson_draw(u, u2, m.cast("double"))


def bootstrap_mean_ci(df: DataFrame, by: str, col: str, replicates: int = 1000,
                      seed: int = 1, level: float = 0.95) -> DataFrame:
    """Per group: n, exact mean, and a percentile bootstrap interval of the mean.

    Resampling with replacement is done the Poisson way: every row of a
    replicate gets a Poisson(1) count. Rows with the same value in a group
    are interchangeable, and the sum of m Poisson(1) counts is one
    Poisson(m) count, so the table is first reduced to (group, value,
    multiplicity) and each replicate draws one Poisson(m) weight per
    distinct value, from a hash of the seed, group, value and replicate.
    The work is distinct values times replicates, whatever the row count,
    and the draws are repeatable with no coordination between tasks.
    """
    vals = df.select(clean_double(by).alias(by), clean_double(col).alias("v")).where(
        F.col(by).isNotNull() & F.col("v").isNotNull())
    exact = vals.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"))
    distinct = vals.groupBy(by, "v").agg(F.count(F.lit(1)).cast("double").alias("_m"))
    reps = distinct.select(by, "v", "_m", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1)))
                           .alias("_r"))
    keys = (F.col(by), F.col("v"), F.col("_r"))
    w = poisson_draw(_uniform(seed, *keys), _uniform(seed, *keys, salt=1), F.col("_m"))
    means = (reps.withColumn("_w", w).groupBy(by, "_r")
             .agg(F.sum(F.col("_w") * F.col("v")).alias("_s"), F.sum("_w").alias("_sw"))
             .where(F.col("_sw") > 0).select(by, (F.col("_s") / F.col("_sw")).alias("_m")))
    a = (1 - level) / 2
    ci = means.groupBy(by).agg(F.percentile("_m", [a, 1 - a]).alias("_ci"))
    return exact.join(ci, by, "left").select(
        by, "n", "mean", F.col("_ci")[0].alias("ci_low"), F.col("_ci")[1].alias("ci_high"))


def scatter_series(df: DataFrame, id_col: str, x: str,
                   series: Mapping[str, Column]) -> DataFrame:
    """Points ``(id, series, x, y)`` for each named y expression, missing ones left out."""
    names = list(series)
    wide = df.select(F.col(id_col), clean_double(x).alias("x"),
                     *[clean_double(e).alias(n) for n, e in series.items()])
    return (wide.where(F.col("x").isNotNull())
            .unpivot([id_col, "x"], names, "series", "y")
            .where(F.col("y").isNotNull())
            .select(id_col, "series", "x", "y"))
