"""Hard negatives: rows of another label that are nearly as close as a positive one.

Scores are inner products of whole-number vectors. Many candidates are packed
into wide integers, one for each component, with a field of its own for every
candidate. Multiplying such an integer once with an anchor's component
multiplies all candidates' components; the sum over components holds every
candidate's exact score in its field.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these percentages of the positive's.
LEAST, MOST = 30, 90
# Rows and anchors compared in one group.
BLOCK = 1 << 15
_LONG = np.iinfo(np.int64)


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)`` of finite doubles; as Python's integers where 64 bits may not do."""
    if not vectors.size or np.abs(vectors).max() < 2.0 ** 52:
        return np.floor(vectors * SCALE).astype(np.int64)
    exact = [int(x) * SCALE if abs(x) >= 2.0 ** 52 else int(np.floor(x * SCALE))
             for x in vectors.ravel().tolist()]
    return np.array(exact, object).reshape(vectors.shape)


class PackedRows:
    """Candidates packed for products with anchors whose components are at most ``largest``."""

    def __init__(self, rows: np.ndarray, largest: int):
        self.count = len(rows)
        # The bias makes every component positive, the middle of a field every sum.
        self.bias = max(0, -int(rows.min(initial=0)))
        most = rows.shape[1] * largest * (int(rows.max(initial=0)) + self.bias)
        need = most.bit_length() // 8 + 1
        self.width = next((w for w in (4, 8) if w >= need), need)
        self.middle = 1 << (8 * self.width - 1)
        self.middles = self._pack([self.middle] * self.count)
        self.packed = [self._pack((column + self.bias).tolist()) for column in rows.T]

    def _pack(self, fields: list[int]) -> int:
        if self.width <= 8:
            data = np.array(fields, f"<u{self.width}").tobytes()
        else:
            data = b"".join(x.to_bytes(self.width, "little") for x in fields)
        return int.from_bytes(data, "little")

    def scores(self, anchor: list[int]) -> np.ndarray:
        """The exact inner product of the anchor with every candidate."""
        total = sum(map(operator.mul, anchor, self.packed), self.middles)
        data = total.to_bytes(self.count * self.width, "little")
        less = self.middle + self.bias * sum(anchor)
        if self.width == 4:
            return np.frombuffer(data, "<u4").astype(np.int64) - less
        fields = (int.from_bytes(data[i:i + self.width], "little") - less
                  for i in range(0, len(data), self.width))
        return np.array([*fields], object)


def _stored(scores: np.ndarray) -> list[int]:
    """Scores as longs; one beyond their range becomes the nearest long."""
    return [max(_LONG.min, min(_LONG.max, int(s))) for s in scores]


def _block(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in order, labels and whole-number vectors."""
    table = table.sort_by("vec_id").combine_chunks()
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return (table["vec_id"].to_numpy(), table["label"].to_numpy(),
            whole_numbers(vectors.reshape(-1, width)))


def find_positives(anchors: pa.Table, rows: pa.Table, width: int,
                   count: int) -> Iterator[tuple[int, int, int]]:
    """Each anchor's best other rows of its own label: anchor, row and score."""
    keys, labels, vectors = _block(anchors, width)
    ids, own, candidates = _block(rows, width)
    for label in np.unique(labels):
        alike = np.flatnonzero(own == label)
        if not len(alike):
            continue
        asked = np.flatnonzero(labels == label)
        packed = PackedRows(candidates[alike], int(np.abs(vectors[asked]).max()))
        for i in asked:
            scores = packed.scores(vectors[i].tolist())
            # Rows are in order of ids, so a stable sort leaves ties to the smaller one.
            best = np.argsort(-scores, kind="stable")[:count + 1]
            best = best[ids[alike[best]] != keys[i]][:count]
            yield from zip([int(keys[i])] * len(best), ids[alike[best]].tolist(),
                           _stored(scores[best]))


def find_negatives(anchors: pa.Table, rows: pa.Table, width: int,
                   count: int) -> Iterator[tuple[int, int, int, int, int]]:
    """The first rows of another label in the range that each positive's score sets."""
    keys, labels, vectors = _block(anchors, width)
    positives = anchors.sort_by("vec_id")["positives"].to_pylist()
    ids, own, candidates = _block(rows, width)
    packed = PackedRows(candidates, int(np.abs(vectors).max(initial=0)))
    for i, found in enumerate(positives):
        # In whole numbers: LEAST * p <= 100 * score <= MOST * p.
        ranges = [(p["vec_id"], p["score"], -(-LEAST * p["score"] // 100), MOST * p["score"] // 100)
                  for p in found]
        scores = packed.scores(vectors[i].tolist())
        use = np.flatnonzero((own != labels[i]) & (scores >= min(r[2] for r in ranges))
                             & (scores <= max(r[3] for r in ranges)))
        use = use[np.argsort(-scores[use], kind="stable")]
        falling = -scores[use]
        for positive, score, least, most in ranges:
            first = int(np.searchsorted(falling, -most, "left"))
            last = int(np.searchsorted(falling, -least, "right"))
            best = use[first:min(last, first + count)]
            for negative, reached in zip(ids[best].tolist(), _stored(scores[best])):
                yield int(keys[i]), positive, negative, score, reached


def _ranked(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. A score is the inner product of the vectors'
    ``floor(SCALE * x)``. An anchor's positives are the POSITIVES best other
    rows of its label; a positive's negatives are the NEGATIVES best rows of
    other labels that score between LEAST and MOST percent of it. Ties go to
    smaller ids. Rows with a null id or label, or a vector that is null, of
    another length than most, or not finite throughout take no part; a score
    beyond a long's range is returned as the nearest long. Anchors meet all
    rows in blocks, whatever their labels, so a common label needs no more
    memory than a rare one.
    """
    value = F.col(vector).cast("array<double>")
    valid = materialize(
        vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long")
                       .alias("label"), value.alias("vector"), F.size(value).alias("width"),
                       F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.col("width") > 0)
               & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                          & (F.abs(x) < float("inf")))))
    size = valid.groupBy("width").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if("is_anchor").alias("anchors")) \
        .orderBy(F.desc("rows"), "width").first()
    width, rows, anchors = size or (1, 0, 0)
    valid = valid.where(F.col("width") == width)
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_blocks, anchor_blocks = max(tasks, -(-rows // BLOCK)), max(1, -(-anchors // BLOCK))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Rows in blocks of their own, repeated for every block of the other side."""
        return df.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)),
                               other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast(
                                   "array<long>"))})

    pair = ["row_block", "anchor_block"]
    stored = dealt(valid.select("vec_id", "label", "vector"), *pair[:1], row_blocks, *pair[1:],
                   anchor_blocks).groupBy(*pair)

    def compared(asked: DataFrame, search, count: int, names: list[str]) -> DataFrame:
        def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            found = [*search(queries, candidates, width, count)] \
                if len(queries) and len(candidates) else []
            columns = zip(*found) if found else [[]] * len(names)
            return pa.table([pa.array(c, pa.int64()) for c in columns], names)

        # Both sides come from one table; new names of the same kind keep them apart.
        own = asked.toDF(*asked.columns)
        return (dealt(own, "anchor_block", anchor_blocks, "row_block", row_blocks)
                .groupBy(*pair).cogroup(stored)
                .applyInArrow(compare, ", ".join(f"{n} long" for n in names)))

    asked = valid.where("is_anchor").select("vec_id", "label", "vector")
    near = compared(asked, find_positives, POSITIVES, ["anchor_id", "vec_id", "score"])
    positives = materialize(_ranked(near, ["anchor_id"], "score", "vec_id", POSITIVES)
                            .groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score"))
                                                      .alias("positives")))
    asked = asked.join(positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = compared(asked, find_negatives, NEGATIVES, ["anchor_id", "positive_id", "negative_id",
                                                        "positive_score", "negative_score"])
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id",
                   NEGATIVES).select("anchor_id", "positive_id", "rank", "negative_id",
                                     "positive_score", "negative_score")
