"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tidewater.operators import words
from tidewater.plans import clinical, logs, text_jobs


def _tables(data_root):
    return os.path.join(data_root, "sf0.1")


def test_top_words_within_bound(spark, data_root):
    t = _tables(data_root)
    exact = {r["word"]: r["count"] for r in text_jobs.word_frequency_job(spark, t).collect()}
    total = sum(exact.values())
    approx = {r["word"]: r["count_est"] for r in text_jobs.approx_top_words(spark, t).collect()}
    assert len(approx) <= 100
    for w, est in approx.items():
        assert abs(est - exact[w]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[99]
    must = [w for w, c in exact.items() if c > kth + 0.002 * total]
    assert all(w in approx for w in must)


def test_top_words_with_a_tiny_summary_still_bounded(spark):
    # Made-up lines: one hot word and many rare ones, summarised with 20 counters.
    lines = [("hot " * 50 + " ".join(f"w{i}_{j}" for j in range(20)),) for i in range(200)]
    df = spark.createDataFrame(lines, "value string").repartition(7)
    exact = {r["word"]: r["count"] for r in words.word_frequency(df).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["count_est"] for r in words.approx_top_words(df, k=5, error=0.05)
           .collect()}
    assert "hot" in got
    assert all(abs(got[w] - exact[w]) <= 0.05 * total for w in got)


def test_vocabulary_size_within_two_percent(spark, data_root):
    t = _tables(data_root)
    exact = text_jobs.word_frequency_job(spark, t)
    r = text_jobs.approx_vocabulary_size(spark, t).first()
    assert r["tokens"] == exact.agg(F.sum("count")).first()[0]
    n = exact.count()
    assert abs(r["distinct_est"] - n) <= 0.02 * n


def test_track_listener_estimates(spark, data_root):
    t = _tables(data_root)
    exact = {r["track_id"]: (r["plays"], r["listeners"])
             for r in logs.track_listener_stats(spark, t).collect()}
    approx = logs.approx_track_listeners(spark, t).collect()
    assert len(approx) == len(exact)
    big_ok, big = 0, 0
    for r in approx:
        plays, listeners = exact[r["track_id"]]
        assert r["plays"] == plays
        assert abs(r["listeners_est"] - listeners) <= 2 + 0.2 * listeners
        if listeners >= 1000:
            big += 1
            big_ok += abs(r["listeners_est"] - listeners) <= 0.05 * listeners
    assert big == 0 or big_ok >= 0.95 * big


def test_session_quantiles_rank_error(spark, data_root):
    t = _tables(data_root)
    vals = np.sort(np.array([r[0] for r in logs.session_log_parse(spark, t)
                             .where("duration_ms > 0").select("duration_ms").collect()]))
    n = len(vals)
    for r in logs.approx_session_quantiles(spark, t).collect():
        assert r["n"] == n
        lo = np.searchsorted(vals, r["value_ms"], "left")
        hi = np.searchsorted(vals, r["value_ms"], "right")
        target = r["quantile"] * n
        assert lo - 0.005 * n <= target <= hi + 0.005 * n


def test_approx_box_stats_rank_error(spark, data_root):
    t = _tables(data_root)
    exact = {(r["stage"], r["column_name"]): r for r in clinical.heart_box_stats(spark, t).collect()}
    vals = clinical._heart_stage_values(spark, t).toPandas()
    for r in clinical.approx_box_stats(spark, t).collect():
        key = (r["stage"], r["column_name"])
        assert r["n"] == exact[key]["n"]
        v = np.sort(vals[(vals.stage == key[0]) & (vals.column_name == key[1])]["v"].to_numpy())
        n = len(v)
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            lo = np.searchsorted(v, r[name], "left")
            hi = np.searchsorted(v, r[name], "right")
            pos = q * (n - 1)
            assert lo - 0.01 * n <= pos <= hi + 0.01 * n


def test_bootstrap_interval_near_normal_interval(spark, data_root):
    t = _tables(data_root)
    raw = clinical.heart_raw(spark, t).where(
        F.col("cp").isNotNull() & F.col("oldpeak").isNotNull() & ~F.isnan("oldpeak"))
    pop = {r["cp"]: (r["n"], r["sd"]) for r in raw.groupBy("cp").agg(
        F.count("*").alias("n"), F.stddev_pop("oldpeak").alias("sd")).collect()}
    for r in clinical.oldpeak_mean_bootstrap_ci(spark, t).collect():
        n, sd = pop[r["cp"]]
        assert r["n"] == n
        if n >= 100:
            h = 1.96 * sd / np.sqrt(n)
            assert abs(r["ci_low"] - (r["mean"] - h)) <= 0.1 * h
            assert abs(r["ci_high"] - (r["mean"] + h)) <= 0.1 * h
