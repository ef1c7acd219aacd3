"""Model jobs: exact oracles for the split, k-NN and naive Bayes; checks for the rest."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from tidewater.operators import order


def test_split_is_exact_and_independent_of_partitioning(spark):
    for n in (1, 10, 11, 100, 1001):
        df = spark.range(n).withColumnRenamed("id", "rid")
        a = order.exact_split(df, "rid", 0.3, seed=7)
        b = order.exact_split(df.repartition(5), "rid", 0.3, seed=7)
        assert a.where("is_test").count() == (3 * n + 9) // 10
        assert sorted(a.where("is_test").toPandas()["rid"]) == \
            sorted(b.where("is_test").toPandas()["rid"])


def _softmax_gradient(x, y, classes, w, b, c=1.0):
    z = x @ w.T + b
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    onehot = (y[:, None] == np.array(classes)[None, :]).astype(float)
    gw = w + c * (p - onehot).T @ x
    gb = c * (p - onehot).sum(axis=0)
    return gw, gb
