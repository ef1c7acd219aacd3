"""Job writers produce the files the jobs promise, and refuse existing folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import clinical, flights, logs, posts, reviews, text_jobs
from tidewater.sources import logs as line_logs
from tidewater.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _lines(spark, path):
    return [r["value"] for r in spark.read.text(path).collect()]


def test_text_writers(spark, tables, scratch):
    out = os.path.join(scratch, "words")
    text_jobs.write_word_frequency(spark, tables, out)
    lines = _lines(spark, out)
    assert lines == sorted(lines, key=lambda s: s.split("\t")[0].encode())
    assert len(lines) == text_jobs.word_frequency_job(spark, tables).count()
    with pytest.raises(Exception):
        text_jobs.write_word_frequency(spark, tables, out)

    sess = os.path.join(scratch, "sessions")
    logs.write_longest_sessions(spark, tables, sess)
    users = [line.split("\t") for line in _lines(spark, sess)]
    assert [u[0] for u in users] == sorted((u[0] for u in users), key=str.encode)
    assert all(len(u) == 2 for u in users)

    report = os.path.join(scratch, "report")
    logs.write_radio_skip_report(spark, tables, report)
    rows = _lines(spark, report)
    assert len(rows) % 3 == 0
    assert all(rows[i + 1].startswith("Total Radio Count\t") and
               rows[i + 2].startswith("Skip Count\t") for i in range(0, len(rows), 3))

    shares = os.path.join(scratch, "shares")
    logs.write_play_share_counts(spark, tables, shares)
    assert len(_lines(spark, shares)) == logs.play_share_count_job(spark, tables).count()

    lookup = os.path.join(scratch, "lookup")
    logs.write_rating_lookup(spark, tables, lookup)
    assert len(_lines(spark, lookup)) <= 1


def test_classified_parse_written_in_one_pass(spark, tables, scratch):
    out = os.path.join(scratch, "plays")
    lines = read_table(spark, tables, "play_log")
    line_logs.write_classified(line_logs.classify_play_lines(lines), line_logs.PLAY_COLUMNS, out)
    written = spark.read.parquet(out)
    assert written.where("status = 'accepted'").count() == logs.play_log_parse(spark, tables).count()
    assert written.where("status = 'rejected'").count() == logs.play_log_rejects(spark, tables).count()


def test_clinical_writers(spark, tables, scratch):
    report = clinical.write_heart_cleaning(spark, tables, os.path.join(scratch, "heart"))
    assert all(r["sentinel_count"] == 0 for r in report["after"])
    assert any(r["sentinel_count"] > 0 for r in report["before"])
    assert spark.read.parquet(os.path.join(scratch, "heart")).count() == \
        clinical.heart_cleaning_job(spark, tables).count()
    hep = clinical.write_hepatitis_cleaning(spark, tables, os.path.join(scratch, "hep"))
    assert len(hep["types"]) == 21
    trim = os.path.join(scratch, "trim")
    clinical.write_hepatitis_outlier_trim(spark, tables, trim)
    t = spark.read.parquet(f"{trim}/trimmed").orderBy("position").toPandas()
    assert (t["protime"].diff().dropna() >= 0).all() and (t["albumin"] >= 2.6).all()
    assert list(t["position"]) == list(range(1, len(t) + 1))


def test_post_and_flight_and_review_writers(spark, tables, scratch):
    out = os.path.join(scratch, "posts")
    posts.write_post_reshape(spark, tables, out)
    subsets = spark.read.parquet(f"{out}/subsets")
    assert {r["subset"] for r in subsets.select("subset").distinct().collect()} <= \
        set(posts.POST_TYPES)
    assert spark.read.parquet(f"{out}/indicators").count() == \
        4 * read_table(spark, tables, "page_posts").count()

    spark.sql(f"CREATE DATABASE IF NOT EXISTS flightdb LOCATION '{scratch}/db'")
    spark.sql("USE flightdb")
    try:
        total = flights.write_flight_cells_job(spark, tables, os.path.join(scratch, "flight"))
        assert total.first() == flights.flight_cells_job(spark, tables).first()
        scan = spark.read.parquet(os.path.join(scratch, "flight", "scan"))
        assert scan.count() == flights.cell_scan_latest(spark, tables).count()
    finally:
        spark.sql("DROP TABLE IF EXISTS flightdb.flight")
        spark.sql("USE default")

    rev = os.path.join(scratch, "reviews")
    reviews.write_review_extraction(spark, tables, rev)
    assert spark.read.parquet(rev).where(F.col("review_no") >= 1).count() == \
        reviews.review_extraction_job(spark, tables).count()


def test_command_line_runs_each_job(spark, scratch):
    from tidewater.plans import text_job
    corpus = os.path.join(scratch, "corpus")
    os.makedirs(corpus)
    with open(os.path.join(corpus, "a.txt"), "w") as fh:
        fh.write("Red fox red\n\n fox, RED \n")
    out = os.path.join(scratch, "words")
    assert text_job.main(["word_frequency", corpus, out]) == 0
    got = dict(line.split("\t") for line in _lines(spark, out))
    assert got == {"": "2", "fox": "1", "fox,": "1", "red": "3"}
    plays = os.path.join(scratch, "plays")
    os.makedirs(plays)
    for i in range(2):
        with open(os.path.join(plays, f"p{i}.csv"), "w") as fh:
            fh.write("UserId,TrackId,Shared,Radio,Skip\n7,20,1,1,0\n")
    report = os.path.join(scratch, "report")
    assert text_job.main(["radio_skip_report", plays, report]) == 0
    assert _lines(spark, report) == ["20\t2", "Total Radio Count\t2", "Skip Count\t2"]
    with pytest.raises(SystemExit):
        text_job.main(["no_such_job", corpus, os.path.join(scratch, "x")])


def test_parse_writers(spark, tables, scratch):
    for writer, parsed, rejects in (
            (logs.write_session_log_parse, logs.session_log_parse, logs.session_log_rejects),
            (logs.write_play_log_parse, logs.play_log_parse, logs.play_log_rejects),
            (logs.write_rating_log_parse, logs.rating_log_parse, logs.rating_log_rejects)):
        out = os.path.join(scratch, writer.__name__)
        writer(spark, tables, out)
        written = spark.read.parquet(out)
        assert written.where("status = 'accepted'").count() == parsed(spark, tables).count()
        assert written.where("status = 'rejected'").count() == rejects(spark, tables).count()
        with pytest.raises(Exception):
            writer(spark, tables, out)
