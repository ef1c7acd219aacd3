"""Assigning documents to shards by jump consistent hashing.

The shard follows from the document's key and the number of shards alone.
When a shard is appended, only the keys that move into it change place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import table_path

SHARDS = 40
# Rows of a shard are numbered in this many groups, so that no task sorts a whole shard.
_GROUPS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, for all keys at once.

    A key draws ever larger shard numbers to jump to, and stays at the last
    one below ``shards``; the draws depend on the key alone.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        stays = target >= shards
        moving, target = moving[~stays], target[~stays]
        shard[moving] = target
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key column; equal keys share a shard, nulls included."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return jump(F.xxhash64(key))


def number_in_shard(rows: DataFrame, order: list[str], shard: str = "shard",
                    name: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows fall into groups by a hash of ``order[0]``; group sizes (at most 1024
    a shard) give each group's first number.
    """
    grouped = rows.withColumn("_group", F.pmod(F.hash(F.lit("slot"), order[0]), F.lit(_GROUPS)))
    sizes = grouped.groupBy(shard, "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard).orderBy("_group")
    firsts = sizes.select(F.col(shard).alias("_shard"), F.col("_group").alias("_g"),
                          (F.sum("_n").over(before) - F.col("_n")).alias("_first"))
    within = F.row_number().over(Window.partitionBy(shard, "_group").orderBy(*order))
    return (grouped.withColumn("_place", within)
            .join(F.broadcast(firsts), (F.col(shard) == F.col("_shard"))
                  & (F.col("_group") == F.col("_g")))
            .withColumn(name, F.col("_first") + F.col("_place") - 1)
            .drop("_group", "_shard", "_g", "_first", "_place"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Shard, place in the shard, and the shard after appending one more.

    A null text has no bytes. Rows with the same key, null included, share a
    shard and get places of their own.
    """
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    keyed = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col(doc_id), shards).alias("shard"),
        shard_of(F.col(doc_id), shards + 1).alias("grown_shard"))
    return number_in_shard(keyed, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards."""
    return shard_documents(spark.read.parquet(table_path(tables_dir, "documents")))
