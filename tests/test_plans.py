"""Plan shapes that matter at scale: pruning, pushdown, partial aggregation, no pair joins."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from tidewater.plans import clinical, flights, logs, posts, reviews, text_jobs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_word_frequency_reads_one_column_and_aggregates_partially(spark, tables):
    p = plan(text_jobs.word_frequency_job(spark, tables))
    assert "ReadSchema: struct<value:string>" in p
    assert p.count("HashAggregate") >= 2 and "partial_count" in p


def test_rating_lookup_pushes_its_key_prefix_to_the_scan(spark, tables):
    p = plan(logs.rating_lookup_job(spark, tables))
    assert "StringStartsWith(value,1,31,)" in p


def test_play_parse_pushes_the_header_test(spark, tables):
    p = plan(logs.play_log_parse(spark, tables))
    assert "Not(EqualTo(line_no,0))" in p


QUERIES = [text_jobs.word_frequency_job, logs.longest_session_job, logs.track_listener_stats,
           logs.movie_rating_stats, clinical.heart_correlation_matrix, clinical.heart_histograms,
           clinical.heart_box_stats, posts.photo_video_merge, posts.post_likes_by_type,
           flights.cell_scan_latest, flights.flight_wide_table, reviews.review_rating_summary]


@pytest.mark.parametrize("job", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_pair_joins_or_row_python(spark, tables, job):
    p = plan(job(spark, tables))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in p


def test_distinct_listeners_aggregate_by_track_and_user_first(spark, tables):
    p = plan(logs.track_listener_stats(spark, tables))
    assert "hashpartitioning(track_id" in p and "user_id" in p


def test_post_dedup_stays_hash_based(spark, tables):
    p = plan(posts.post_likes_by_type(spark, tables))
    assert "SortAggregate" not in p


def test_current_rating_pick_is_hash_based(spark, tables):
    p = plan(logs.movie_rating_stats(spark, tables))
    assert "SortAggregate" not in p


def shuffles(df) -> int:
    return len(re.findall(r"- Exchange \(", plan(df)))


def test_shared_accounts_deal_sessions_once(spark, tables):
    # The sessions, read for the sums per hour and for the result; then hours there and back, and users.
    assert shuffles(logs.shared_account_report(spark, tables)) <= 5


def test_file_keywords_split_the_text_once(spark, tables):
    p = plan(text_jobs.file_keywords(spark, tables))
    assert len(re.findall(r"- (\* )?Generate \(", p)) == 1 and "Join" not in p
