"""Mixing sources to target weights by pivotal dependent rounding.

A source's target is a number of words; target over size is the number of
copies each of its documents should get, usually a fraction. Pivotal rounding
takes two documents with fractional copies and moves words from one to the
other until one of them has a whole number. Which of them gains is drawn so
that each document's expected copies stay as they were, while the source's
total does not change at all. Groups of documents are rounded side by side,
and what each group leaves over, one document at most, is rounded in the next,
smaller round of groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import WORD
from tidewater.session import materialize
from tidewater.sources.tables import table_path

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
# Documents rounded in one group.
GROUP_ROWS = 4096
_ROUNDED = "doc_id long, source string, size long, copies long, rest double"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources, ordered by code point with null last, weigh ``weights`` in turn
    and share all words. A target stops at ``most`` times the source's size;
    what lies above is shared again by weight. Since capped sources stay
    capped, the final share per weight is found by capping sources in order of
    size over weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place - 1, F.lit(len(weights)))
                                                          + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn(
        "_level", most * F.col("source_size") / F.col("weight"))
    order = Window.orderBy("_level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    capped = most * (F.sum("source_size").over(order) - F.col("source_size"))
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight")
    shared = ranked.withColumns({"_share": (total - capped) / open_weight,
                                 "_turn": F.row_number().over(order)})
    # The first source that its share does not fill sets the share of all after it.
    final = F.min(F.when(F.col("_share") <= F.col("_level"), F.struct("_turn", "_share")))
    return (shared.withColumn("_final", final.over(everything)["_share"])
            .withColumn("target", F.least((most * F.col("source_size")).cast("double"),
                                          F.coalesce(F.col("_final") * F.col("weight"),
                                                     F.lit(float("inf")))))
            .drop("_level", "_share", "_turn", "_final"))


def round_group(size: np.ndarray, copies: np.ndarray, rest: np.ndarray,
                draws: np.ndarray) -> None:
    """Round fractional copies in place until one document at most has a fraction.

    ``rest`` holds each document's fraction in (0, 1); ``draws`` uniform
    numbers. Large documents come first, so that the one left over is small.
    """
    open_one = -1
    for i in np.flatnonzero(rest > 0).tolist():
        if open_one < 0:
            open_one = i
            continue
        a, b = open_one, i
        gain = min((1 - rest[a]) * size[a], rest[b] * size[b])
        loss = min(rest[a] * size[a], (1 - rest[b]) * size[b])
        moved = gain if draws[i] * (gain + loss) < loss else -loss
        for k, words in ((a, moved), (b, -moved)):
            rest[k] += words / size[k]
            if rest[k] > 1 - 1e-9:
                copies[k] += 1
                rest[k] = 0.0
            elif rest[k] < 1e-9:
                rest[k] = 0.0
        open_one = a if rest[a] > 0 else b if rest[b] > 0 else -1


def _round(rows: DataFrame, groups: int, level: int) -> DataFrame:
    """Round each source's documents in groups by a hash of their key."""

    def group(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True])
        copies, rest = frame["copies"].to_numpy(copy=True), frame["rest"].to_numpy(copy=True)
        round_group(frame["size"].to_numpy(), copies, rest, frame["draw"].to_numpy())
        return frame.assign(copies=copies, rest=rest)[["doc_id", "source", "size", "copies",
                                                       "rest"]]

    noise = F.xxhash64(F.lit(level), "doc_id", "size", "_copy")
    return materialize(
        rows.withColumn("_copy", F.lit(level)).withColumn(
            "draw", F.pmod(noise, F.lit(1 << 52)) / float(1 << 52))
        .withColumn("_group", F.pmod(F.xxhash64("doc_id", "size"), F.lit(groups)))
        .groupBy("source", "_group").applyInPandas(group, _ROUNDED))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES,
                doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Copies of each document such that each source's words meet its target.

    Returns doc_id, size, source, source_size, target and copies. Texts that
    are null or hold no word have size 0 and get no copy. Rows with a null key or source take
    part like others. Equal input gives equal output.
    """
    sized = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
                        .alias("size"))
    sized = materialize(sized)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                        F.count(F.lit(1)).alias("rows"))
    targets = materialize(source_targets(sizes, weights, most))
    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = targets.select(F.col("source").alias("_source"), "source_size", "target",
                            F.least(mean, F.lit(float(most))).alias("_mean"))
    started = (sized.join(shares, F.col("source").eqNullSafe(F.col("_source")))
               .select("doc_id", "source", "size",
                       F.when(F.col("size") > 0, F.floor("_mean")).otherwise(0).alias("copies"),
                       F.when(F.col("size") > 0, F.col("_mean") - F.floor("_mean")).otherwise(0.0)
                       .alias("rest")))
    groups = 1 + (targets.agg(F.max("rows")).first()[0] or 0) // GROUP_ROWS
    level, done = 0, []
    while True:
        rounded = _round(started, groups, level)
        done.append(rounded.where("rest = 0"))
        started = rounded.where("rest > 0")
        if groups == 1:
            break
        groups, level = 1 + groups // GROUP_ROWS, level + 1
    # One document a source can be left with a fraction: the nearer whole number stands.
    done.append(started.withColumn("copies", F.col("copies") + F.round("rest").cast("long")))
    for part in done[1:]:
        done[0] = done[0].unionByName(part)
    return (done[0].join(shares, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source", "source_size", "target", "copies"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"), "source")
