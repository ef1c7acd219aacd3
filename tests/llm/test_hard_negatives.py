"""Mined hard negatives against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, vector string, width int, rank int"


def _expected(data: dict[int, tuple[list[int], int]]) -> set[tuple]:
    found = set()
    for anchor, (own, label) in data.items():
        if anchor % 10:
            continue
        score = {k: sum(a * b for a, b in zip(own, v)) for k, (v, _) in data.items()}
        order = sorted(data, key=lambda k: (-score[k], k))
        for p in [k for k in order if data[k][1] == label and k != anchor][:5]:
            near = [k for k in order if data[k][1] != label
                    and 30 * score[p] <= 100 * score[k] <= 90 * score[p]][:10]
            found |= {(anchor, p, i, k, score[p], score[k]) for i, k in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("scale", [1.0, 1e5, 7e5])
def test_mined_rows_equal_brute_force(spark, scale, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((300, 8)) * scale
    vectors[200:230] = vectors[200]
    labels = np.where(rng.random(300) < 0.4, 0, rng.integers(1, 6, 300)).tolist()
    rows = [(i, v.tolist(), k, "x", 1, 1) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1), (1010, [1.0] * 8, None), (1020, [float("nan")] * 8, 1),
           (1030, [None] * 8, 1), (1040, [1.0], 1), (None, [1.0] * 8, 1), (1050, [], 1)]
    table = spark.createDataFrame(rows + [(*r, "x", 1, 1) for r in odd], SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    whole = {i: (np.floor(v * 256).astype(int).tolist(), k)
             for i, (v, k) in enumerate(zip(vectors, labels))}
    expected = _expected(whole)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100


def test_scores_beyond_a_long_stop_at_its_range(spark):
    rows = [(i, [1e30 if i < 3 else 6e29, 1.0], int(i > 2), "x", 1, 1) for i in range(6)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA),
                                               F.col("vec_id") == 0).collect()
    assert all(r.positive_score == 2**63 - 1 for r in found)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("largest", [3, 2**20, 2**45])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(1)
    rows = rng.integers(-largest, largest + 1, (50, 6))
    anchor = rng.integers(-largest, largest + 1, 6).tolist()
    packed = hard_negatives.PackedRows(rows, largest)
    assert [int(s) for s in packed.scores(anchor)] == [
        sum(a * b for a, b in zip(anchor, row)) for row in rows.tolist()]
