"""Properties that hold for any input: sizes, sums and independence from partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import order, reshape, stats, words

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6)), max_size=40)
texts = st.lists(st.text(alphabet=" \tabAB ΣΟ,.", max_size=12), max_size=25)


@SETTINGS
@given(values, st.integers(1, 12))
def test_bin_counts_sum_to_non_missing(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    h = stats.histogram(df, ["x"], bins=bins).collect()
    present = [x for x in xs if x is not None and x == x]
    assert sum(r["count"] for r in h) == len(present)
    assert len(h) == (bins if present else 0)


@SETTINGS
@given(st.integers(0, 60), st.integers(1, 9), st.sampled_from([0.1, 0.3, 0.5]))
def test_split_exact_and_partition_free(spark, n, parts, frac):
    df = spark.range(n).withColumnRenamed("id", "rid")
    a = {r["rid"] for r in order.exact_split(df, "rid", frac).where("is_test").collect()}
    b = {r["rid"] for r in order.exact_split(df.repartition(parts), "rid", frac)
         .where("is_test").collect()}
    size = -(-n * int(frac * 10) // 10)
    assert a == b and len(a) == size


@SETTINGS
@given(texts, st.integers(1, 6))
def test_word_counts_partition_free_and_case_free(spark, lines, parts):
    df = spark.createDataFrame([(t,) for t in lines], "value string")
    one = {r["word"]: r["count"] for r in words.word_frequency(df.coalesce(1)).collect()}
    many = {r["word"]: r["count"] for r in words.word_frequency(df.repartition(parts)).collect()}
    upper = spark.createDataFrame([(t.upper(),) for t in lines], "value string")
    up = {r["word"]: r["count"] for r in words.word_frequency(upper).collect()}
    assert one == many
    assert sum(one.values()) == sum(up.values())


@SETTINGS
@given(st.integers(0, 20), st.integers(1, 4))
def test_melt_size(spark, rows, cols):
    names = [f"c{i}" for i in range(cols)]
    df = spark.range(rows).select("id", *[F.lit(None).cast("string").alias(c) for c in names])
    assert reshape.melt(df, names, ["id"]).count() == rows * cols


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=30), st.integers(1, 5))
def test_numbering_is_a_permutation_in_order(spark, xs, parts):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "k long, x long")
    out = order.number_rows(df.repartition(parts),
                            [F.col("x").desc_nulls_last(), F.col("k")]).orderBy("position")
    got = out.collect()
    assert [r["position"] for r in got] == list(range(1, len(xs) + 1))
    keys = [(-(r["x"]) if r["x"] is not None else float("inf"), r["k"]) for r in got]
    assert keys == sorted(keys)
