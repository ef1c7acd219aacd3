"""Log and word jobs against their reference SQL, on the regular and odd tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_matches, duckdb_result
from tidewater.plans import logs, text_jobs

CASES = [
    (logs.play_log_parse, logs.PARSED_PLAYS_SQL),
    (logs.play_share_count_job, logs.PLAY_SHARE_COUNTS_SQL),
    (logs.radio_skip_report_job, logs.RADIO_SKIP_REPORT_SQL),
    (logs.track_listener_stats, logs.TRACK_LISTENER_STATS_SQL),
    (logs.track_radio_skip_stats, logs.TRACK_RADIO_SKIP_STATS_SQL),
    (logs.user_listening_profile, logs.USER_LISTENING_PROFILE_SQL),
    (logs.session_log_parse, logs.SESSION_ROWS_SQL),
    (logs.longest_session_job, logs.LONGEST_SESSIONS_SQL),
    (logs.top_session_users, logs.TOP_SESSION_USERS_SQL),
    (logs.session_duration_stats, logs.SESSION_DURATION_STATS_SQL),
    (logs.movie_rating_stats, logs.MOVIE_RATING_STATS_SQL),
    (logs.rating_lookup_job, logs.RATING_LOOKUP_SQL),
    (text_jobs.word_frequency_job, text_jobs.WORD_COUNTS_SQL),
    (logs.session_log_rejects, logs.SESSION_REJECTS_SQL),
    (logs.play_log_rejects, logs.PLAY_REJECTS_SQL),
    (logs.related_tracks, logs.RELATED_TRACKS_SQL),
    (logs.concurrent_sessions_by_day, logs.CONCURRENT_SESSIONS_SQL),
    (logs.shared_account_report, logs.SHARED_ACCOUNTS_SQL),
    (logs.session_retention_by_week, logs.SESSION_RETENTION_SQL),
    (logs.play_share_count_job_lines, logs.PLAY_SHARE_LINES_SQL),
    (logs.radio_skip_rejects, logs.RADIO_SKIP_REJECTS_SQL),
    (logs.log_ingest_report, logs.LOG_INGEST_REPORT_SQL),
    (text_jobs.file_keywords, text_jobs.FILE_KEYWORDS_SQL),
    (logs.rating_log_rejects, logs.RATING_REJECTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_matches(job(spark, tables), sql, tables)


def test_rating_parse_reference_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        assert_matches(logs.rating_log_parse(spark, tables), logs.PARSED_RATINGS_SQL, tables)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_index_matches_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    found = {(r.word, r.file_name): (r["count"], r.line_nos)
             for r in text_jobs.word_index_job(spark, tables).collect()}
    expected = duckdb_result(text_jobs.WORD_INDEX_SQL, tables)
    assert found == {(w, f): (n, list(at)) for w, f, n, at in expected.itertuples(index=False)}
