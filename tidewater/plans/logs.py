"""Jobs over the session, play and rating line tables.

The batch jobs mirror classic one-map-one-reduce log jobs (longest session
per user, plays and shares per key, radio and skip report, one rating
lookup) and add the statistics those jobs are named for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.strings import split_fields
from tidewater.operators import activity, concurrency, order, overlap
from tidewater.operators.reshape import union_subsets
from tidewater.sources import logs
from tidewater.sources.sinks import write_key_value
from tidewater.sources.tables import read_table

LINE_COLUMNS = ["line_id", "file_name", "line_no", "value"]


def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name, LINE_COLUMNS)


# ---------------------------------------------------------------- sessions

def session_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed session rows; invalid lines go to the quarantine (``session_log_rejects``)."""
    return logs.session_rows(_lines(spark, tables_dir, "session_log"))


def write_session_log_parse(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write parsed sessions and the quarantine in one pass (``status=`` partitions)."""
    logs.write_classified(logs.classify_session_lines(_lines(spark, tables_dir, "session_log")),
                          logs.SESSION_COLUMNS, output)


def session_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session lines that fail parsing, with file, line number and reason."""
    return logs.rejected(logs.classify_session_lines(_lines(spark, tables_dir, "session_log")))


def _valid_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = logs.classify_session_lines(_lines(spark, tables_dir, "session_log"))
    return c.where(F.col("reason").isNull())


def longest_session_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the login and logout texts of the longest positive session."""
    return activity.longest_session(_valid_sessions(spark, tables_dir))


def write_longest_sessions(spark: SparkSession, tables_dir: str, output: str) -> int:
    """Write ``user<TAB>login,logout`` lines in user byte order (empty when none).

    Returns how many lines of the log were invalid and so skipped.
    """
    df = longest_session_job(spark, tables_dir)
    write_key_value(df, output, "user_id", F.concat_ws(",", "login", "logout"))
    return session_log_rejects(spark, tables_dir).count()


def top_session_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose longest session is the longest of all, ties included."""
    return activity.top_session_users(longest_session_job(spark, tables_dir))


def session_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: sessions, positive sessions, total, mean and longest time."""
    return activity.session_duration_stats(session_log_parse(spark, tables_dir))


def approx_session_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive durations."""
    return activity.approx_duration_quantiles(session_log_parse(spark, tables_dir))


def concurrent_sessions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the most sessions open at once and when that was first reached."""
    sessions = session_log_parse(spark, tables_dir).select(
        "user_id", "session_id", "login", "logout").distinct()
    return concurrency.daily_peaks(sessions, "login", "logout").withColumnRenamed(
        "peak", "peak_sessions").select("day", "peak_sessions", "peak_at")


def shared_account_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with sessions open at the same time from different addresses.

    Repeats of a session from the same address count once. An empty address is
    an address like any other.
    """
    address = F.get(split_fields("value"), 2)
    sessions = _valid_sessions(spark, tables_dir).select(
        "user_id", "session_id", address.alias("client_ip"), "login", "logout")
    return concurrency.clashes(
        sessions, "user_id", "client_ip", "login", "logout", distinct=True).toDF(
        "user_id", "sessions", "clashing_sessions", "first_clash_at")


def session_retention_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen in a week, how many log in again in each later week."""
    return activity.weekly_retention(session_log_parse(spark, tables_dir), "user_id", "login")


def log_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines, headers skipped, lines accepted and rejected."""
    kinds = {"session_log": logs.classify_session_lines,
             "play_log": lambda lines: logs.classify_play_lines(lines, None),
             "rating_log": logs.classify_rating_lines}
    reports = []
    for name, classify in kinds.items():
        # Only play files begin with a header that is skipped.
        header = (F.col("line_no") == 0) if name == "play_log" else F.lit(False)
        count = F.count(F.lit(1))
        headers = F.count_if(header)
        accepted = F.count_if(~header & F.col("reason").isNull())
        reports.append(classify(_lines(spark, tables_dir, name)).groupBy("file_name").agg(
            count.alias("lines"), headers.alias("headers"), accepted.alias("accepted"),
            (count - headers - accepted).alias("rejected"))
            .select(F.lit(name).alias("log_name"), "*"))
    return union_subsets(*reports)


# ------------------------------------------------------------------- plays

def play_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed play rows, headers skipped; short lines go to the quarantine."""
    return logs.play_rows(_lines(spark, tables_dir, "play_log"))


def write_play_log_parse(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write parsed plays and the quarantine in one pass (``status=`` partitions)."""
    logs.write_classified(logs.classify_play_lines(_lines(spark, tables_dir, "play_log")),
                          logs.PLAY_COLUMNS, output)


def play_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play lines (headers aside) with fewer than three fields, with the reason."""
    return logs.rejected(logs.classify_play_lines(_lines(spark, tables_dir, "play_log")))


def play_share_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per track plus shares per sharing user, in one key space."""
    return activity.play_share_counts(play_log_parse(spark, tables_dir))


def play_share_count_job_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that ``write_play_share_counts`` writes, with their place from 1."""
    numbered = order.number_rows(play_share_count_job(spark, tables_dir), [F.col("key")])
    return numbered.select("position", F.concat_ws("\t", "key", "count").alias("line"))


def write_play_share_counts(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write ``key<TAB>count`` lines in key byte order; fails if the folder exists."""
    write_key_value(play_share_count_job(spark, tables_dir), output, "key", "count")


def radio_skip_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play lines that the radio and skip report can't count, with the reason."""
    return logs.rejected(logs.classify_flag_lines(_lines(spark, tables_dir, "play_log"))).drop("value")


def _flagged_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays whose radio and skip fields are both integers."""
    return play_log_parse(spark, tables_dir).where(
        F.col("radio").isNotNull() & F.col("skip").isNotNull())


def radio_skip_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three report lines per track: ones and zeros across both flags.

    Lines that don't count are in ``radio_skip_rejects``.
    """
    lines = logs.classify_flag_lines(_lines(spark, tables_dir, "play_log"))
    return activity.radio_skip_report(logs.accepted(lines, logs.PLAY_COLUMNS))


def write_radio_skip_report(spark: SparkSession, tables_dir: str, output: str,
                            rejects: str | None = None) -> None:
    """Write ``label<TAB>value`` lines, three per track, tracks in byte order.

    The lines that don't count go to the folder ``rejects``, if given, with
    file, line number and reason.
    """
    if rejects:
        radio_skip_rejects(spark, tables_dir).write.mode("errorifexists").parquet(rejects)
    df = radio_skip_report_job(spark, tables_dir)
    write_key_value(df, output, "label", "value", order=["track_id", "line"])


def track_listener_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: plays, distinct listeners, shares."""
    return activity.track_listener_stats(play_log_parse(spark, tables_dir))


def related_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each track, the ten tracks whose listeners overlap most with its own."""
    found = overlap.related_items(play_log_parse(spark, tables_dir), "track_id", "user_id")
    return found.toDF("track_id", "position", "related_track_id", "common", "similarity")


def approx_track_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: plays and an estimate of distinct listeners."""
    return activity.approx_track_listeners(play_log_parse(spark, tables_dir))


def track_radio_skip_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track and in total: plays, radio plays and skips counted apart."""
    return activity.track_radio_skip_stats(_flagged_plays(spark, tables_dir))


def user_listening_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener: plays, tracks, shares, radio plays, skips, skip rate."""
    return activity.user_listening_profile(play_log_parse(spark, tables_dir))


# ----------------------------------------------------------------- ratings

def rating_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating rows; lines under three fields go to the quarantine."""
    return logs.rating_rows(_lines(spark, tables_dir, "rating_log"))


def write_rating_log_parse(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write parsed ratings and the quarantine in one pass (``status=`` partitions)."""
    logs.write_classified(logs.classify_rating_lines(_lines(spark, tables_dir, "rating_log")),
                          logs.RATING_COLUMNS, output)


def rating_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines with fewer than three fields, with the reason."""
    return logs.rejected(logs.classify_rating_lines(_lines(spark, tables_dir, "rating_log")))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: raters and mean, lowest and highest current rating."""
    return activity.movie_rating_stats(rating_log_parse(spark, tables_dir))


def rating_lookup_job(spark: SparkSession, tables_dir: str, user: str = "1",
                      movie: str = "31") -> DataFrame:
    """The labelled rating line of one user for one movie.

    Lines are first narrowed with a prefix test on the raw text, which the
    Parquet reader can check against row-group statistics; the exact field
    comparison follows.
    """
    lines = _lines(spark, tables_dir, "rating_log")
    if "," not in user and "," not in movie:
        lines = lines.where(F.col("value").startswith(f"{user},{movie},"))
    rows = logs.rating_rows(lines)
    return activity.rating_lookup(rows, user, movie)


def write_rating_lookup(spark: SparkSession, tables_dir: str, output: str,
                        user: str = "1", movie: str = "31") -> None:
    """Write the one ``key<TAB>value`` line (or none); fails if the folder exists."""
    write_key_value(rating_lookup_job(spark, tables_dir, user, movie), output, "key", "value")


# ------------------------------------------------------------ reference SQL
# Shared pieces: fields split on commas with trailing empty fields dropped,
# and Java's trim of characters up to U+0020.

_SPLIT = "string_split(regexp_replace(value, ',+$', ''), ',')"
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

PARSED_PLAYS_SQL = f"""
WITH f AS (
  SELECT line_id, {_SPLIT} AS f FROM play_log WHERE line_no <> 0
), t AS (
  SELECT line_id, len(f) AS nf,
         {_TRIM.format(x='f[1]')} AS u, {_TRIM.format(x='f[2]')} AS tr,
         {_TRIM.format(x='f[3]')} AS s, {_TRIM.format(x='f[4]')} AS r,
         {_TRIM.format(x='f[5]')} AS k
  FROM f
)
SELECT line_id, u AS user_id, tr AS track_id, s = '1' AS shared,
       CASE WHEN regexp_matches(r, '^[+-]?[0-9]+$') THEN TRY_CAST(r AS INTEGER) END AS radio,
       CASE WHEN regexp_matches(k, '^[+-]?[0-9]+$') THEN TRY_CAST(k AS INTEGER) END AS skip
FROM t WHERE nf >= 3
"""

PLAY_SHARE_COUNTS_SQL = f"""
WITH p AS ({PARSED_PLAYS_SQL})
SELECT key, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT track_id AS key FROM p
  UNION ALL SELECT user_id FROM p WHERE shared
) GROUP BY key
"""

PLAY_SHARE_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY encode(key)) AS position, key || chr(9) || count AS line
FROM ({PLAY_SHARE_COUNTS_SQL})
"""

RADIO_SKIP_REJECTS_SQL = f"""
WITH f AS (SELECT *, {_SPLIT} AS f FROM play_log WHERE line_no <> 0),
r AS (
  SELECT *, CASE WHEN len(f) < 5 THEN 'too_few_fields'
    WHEN NOT regexp_matches({_TRIM.format(x='f[4]')}, '^[+-]?[0-9]+$') THEN 'bad_radio'
    WHEN NOT regexp_matches({_TRIM.format(x='f[5]')}, '^[+-]?[0-9]+$') THEN 'bad_skip' END AS reason
  FROM f
)
SELECT line_id, file_name, line_no, reason FROM r WHERE reason IS NOT NULL
"""

RADIO_SKIP_REPORT_SQL = f"""
WITH p AS ({PARSED_PLAYS_SQL}),
t AS (
  SELECT track_id,
         CAST(count_if(radio = 1) + count_if(skip = 1) AS BIGINT) AS ones,
         CAST(count_if(radio = 0) + count_if(skip = 0) AS BIGINT) AS zeros
  FROM p WHERE radio IS NOT NULL AND skip IS NOT NULL GROUP BY track_id
)
SELECT track_id, 1 AS line, track_id AS label, ones AS value FROM t
UNION ALL SELECT track_id, 2, 'Total Radio Count', ones FROM t
UNION ALL SELECT track_id, 3, 'Skip Count', zeros FROM t
"""

TRACK_LISTENER_STATS_SQL = f"""
WITH p AS ({PARSED_PLAYS_SQL})
SELECT track_id, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT user_id) AS BIGINT) AS listeners,
       CAST(count_if(shared) AS BIGINT) AS shares
FROM p GROUP BY track_id
"""

RELATED_TRACKS_SQL = f"""
WITH e AS (SELECT DISTINCT track_id, user_id FROM ({PARSED_PLAYS_SQL})),
n AS (SELECT track_id, count(*) AS n FROM e GROUP BY track_id),
c AS (
  SELECT a.track_id, b.track_id AS related, count(*) AS common
  FROM e a JOIN e b ON a.user_id = b.user_id AND a.track_id <> b.track_id
  GROUP BY a.track_id, b.track_id HAVING count(*) >= 2
), s AS (
  SELECT c.*, common / (x.n + y.n - common) AS similarity
  FROM c JOIN n x ON x.track_id = c.track_id JOIN n y ON y.track_id = c.related
), r AS (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY similarity DESC, related) AS position
  FROM s
)
SELECT track_id, CAST(position AS INTEGER) AS position, related AS related_track_id,
       CAST(common AS BIGINT) AS common, similarity
FROM r WHERE position <= 10
"""

TRACK_RADIO_SKIP_STATS_SQL = f"""
WITH p AS ({PARSED_PLAYS_SQL}),
q AS (SELECT * FROM p WHERE radio IS NOT NULL AND skip IS NOT NULL)
SELECT track_id, false AS is_total, CAST(count(*) AS BIGINT) AS plays,
       CAST(count_if(radio = 1) AS BIGINT) AS radio_plays,
       CAST(count_if(skip = 1) AS BIGINT) AS skips
FROM q GROUP BY track_id
UNION ALL
SELECT NULL, true, CAST(count(*) AS BIGINT), CAST(count_if(radio = 1) AS BIGINT),
       CAST(count_if(skip = 1) AS BIGINT) FROM q
"""

USER_LISTENING_PROFILE_SQL = f"""
WITH p AS ({PARSED_PLAYS_SQL})
SELECT user_id, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT track_id) AS BIGINT) AS tracks,
       CAST(count_if(shared) AS BIGINT) AS shares,
       CAST(count_if(radio = 1) AS BIGINT) AS radio_plays,
       CAST(count_if(skip = 1) AS BIGINT) AS skips,
       CASE WHEN count(skip) > 0 THEN count_if(skip = 1) / count(skip) END AS skip_rate
FROM p GROUP BY user_id
"""

# Session times: yyyy-M-d H:m:s with an optional fraction, validated as a
# real calendar time and read as UTC.
_TS = ("CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} "
       "[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}([.][0-9]+)?$') "
       "THEN try_strptime(regexp_replace({x}, '[.][0-9]+$', ''), '%Y-%m-%d %H:%M:%S') "
       "+ to_microseconds(CAST(rpad(coalesce(regexp_extract({x}, '[.]([0-9]+)$', 1), ''), 6, '0')[1:6] "
       "AS BIGINT)) END")

PARSED_SESSIONS_SQL = f"""
WITH f AS (SELECT line_id, {_SPLIT} AS f FROM session_log),
t AS (
  SELECT line_id, f[1] AS user_id, f[2] AS session_id, f[6] AS login_text,
         f[8] AS logout_text, len(f) AS nf,
         {_TS.format(x='f[6]')} AS login, {_TS.format(x='f[8]')} AS logout
  FROM f
)
SELECT line_id, user_id, session_id, login_text, logout_text,
       CAST(login AS TIMESTAMP) AS login, CAST(logout AS TIMESTAMP) AS logout,
       CAST(epoch_ms(logout) - epoch_ms(login) AS BIGINT) AS duration_ms
FROM t WHERE nf >= 8 AND login IS NOT NULL AND logout IS NOT NULL
"""

SESSION_ROWS_SQL = f"""
SELECT line_id, user_id, session_id, login, logout, duration_ms FROM ({PARSED_SESSIONS_SQL})
"""

LONGEST_SESSIONS_SQL = f"""
WITH s AS ({PARSED_SESSIONS_SQL}),
r AS (
  SELECT user_id, login_text, logout_text, duration_ms,
         row_number() OVER (PARTITION BY user_id
           ORDER BY duration_ms DESC, login, login_text, logout_text) AS rn
  FROM s WHERE duration_ms > 0
)
SELECT u.user_id, r.login_text AS login, r.logout_text AS logout, r.duration_ms
FROM (SELECT DISTINCT user_id FROM s) u LEFT JOIN r ON r.user_id = u.user_id AND r.rn = 1
"""

TOP_SESSION_USERS_SQL = f"""
WITH l AS ({LONGEST_SESSIONS_SQL})
SELECT * FROM l WHERE duration_ms = (SELECT max(duration_ms) FROM l)
"""

SESSION_DURATION_STATS_SQL = f"""
WITH s AS (SELECT DISTINCT user_id, session_id, login, logout, duration_ms
           FROM ({PARSED_SESSIONS_SQL}))
SELECT user_id, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count_if(duration_ms > 0) AS BIGINT) AS positive_sessions,
       CAST(coalesce(sum(duration_ms) FILTER (WHERE duration_ms > 0), 0) AS BIGINT) AS total_ms,
       avg(duration_ms) FILTER (WHERE duration_ms > 0) AS mean_ms,
       max(duration_ms) FILTER (WHERE duration_ms > 0) AS max_ms
FROM s GROUP BY user_id
"""

CONCURRENT_SESSIONS_SQL = f"""
WITH s AS (SELECT DISTINCT user_id, session_id, login, logout FROM ({PARSED_SESSIONS_SQL})
           WHERE logout > login),
t AS (
  SELECT login AS moment FROM s
  UNION SELECT unnest(generate_series((SELECT date_trunc('day', min(login)) FROM s)::TIMESTAMP,
                                      (SELECT max(logout) FROM s), INTERVAL 1 DAY))
), o AS (
  SELECT moment, count(*) AS n FROM t JOIN s ON s.login <= moment AND s.logout > moment
  GROUP BY moment
), r AS (
  SELECT *, row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) AS rn FROM o
)
SELECT CAST(moment AS DATE) AS day, CAST(n AS BIGINT) AS peak_sessions, moment AS peak_at
FROM r WHERE rn = 1
"""

SHARED_ACCOUNTS_SQL = f"""
WITH s AS (
  SELECT DISTINCT p.user_id, p.session_id, {_SPLIT}[3] AS client_ip, p.login, p.logout
  FROM ({PARSED_SESSIONS_SQL}) p JOIN session_log USING (line_id) WHERE p.logout > p.login
), n AS (SELECT *, row_number() OVER () AS id FROM s),
c AS (
  SELECT a.user_id, a.id, min(greatest(a.login, b.login)) AS clash_at
  FROM n a JOIN n b ON a.user_id = b.user_id AND a.client_ip <> b.client_ip
    AND a.login < b.logout AND b.login < a.logout
  GROUP BY a.user_id, a.id
)
SELECT n.user_id, CAST(count(*) AS BIGINT) AS sessions, CAST(count(c.id) AS BIGINT) AS clashing_sessions,
       min(c.clash_at) AS first_clash_at
FROM n LEFT JOIN c ON c.id = n.id GROUP BY n.user_id HAVING count(c.id) > 0
"""

SESSION_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', login) AS DATE) AS week
           FROM ({PARSED_SESSIONS_SQL})),
f AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS first_week FROM w),
n AS (SELECT first_week, count(DISTINCT user_id) AS n FROM f GROUP BY first_week)
SELECT f.first_week, CAST((week - f.first_week) // 7 AS INTEGER) AS weeks_later,
       CAST(any_value(n.n) AS BIGINT) AS new_users, CAST(count(*) AS BIGINT) AS active_users,
       count(*) / any_value(n.n) AS retention
FROM f JOIN n ON n.first_week = f.first_week GROUP BY f.first_week, week
"""

PARSED_RATINGS_SQL = f"""
WITH f AS (SELECT line_id, {_SPLIT} AS f FROM rating_log),
t AS (
  SELECT line_id, f[1] AS user_id, f[2] AS movie_id, f[3] AS rating_text, f[4] AS sec,
         len(f) AS nf, {_TRIM.format(x='f[3]')} AS rt
  FROM f
), n AS (
  SELECT *, CASE WHEN regexp_matches(rt, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                 THEN TRY_CAST(rt AS DOUBLE) END AS num
  FROM t
)
SELECT line_id, user_id, movie_id, rating_text,
       CASE WHEN num BETWEEN 0.5 AND 5.0 AND floor(num * 2) = num * 2 THEN num END AS rating,
       CASE WHEN regexp_matches(sec, '^[+-]?[0-9]+$')
            THEN make_timestamp(TRY_CAST(sec AS BIGINT) * 1000000) END AS rated_at
FROM n WHERE nf >= 3
"""

MOVIE_RATING_STATS_SQL = f"""
WITH r AS (SELECT * FROM ({PARSED_RATINGS_SQL}) WHERE rating IS NOT NULL),
c AS (
  SELECT movie_id, rating, row_number() OVER (PARTITION BY user_id, movie_id
     ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn FROM r
)
SELECT movie_id, CAST(count(*) AS BIGINT) AS raters, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM c WHERE rn = 1 GROUP BY movie_id
"""

RATING_LOOKUP_SQL = f"""
WITH f AS (SELECT {_SPLIT} AS f FROM rating_log)
SELECT 'User ID: ' || f[1] AS key,
       'Recommended Movie: ' || f[2] || ', Rating: ' || min(f[3]) AS value
FROM f WHERE len(f) >= 3 AND f[1] = '1' AND f[2] = '31' GROUP BY f[1], f[2]
"""

SESSION_REJECTS_SQL = f"""
WITH f AS (SELECT line_id, file_name, line_no, value, {_SPLIT} AS f FROM session_log),
t AS (
  SELECT *, len(f) AS nf, {_TS.format(x='f[6]')} AS login, {_TS.format(x='f[8]')} AS logout
  FROM f
)
SELECT line_id, file_name, line_no, value,
       CASE WHEN nf < 8 THEN 'too_few_fields' WHEN login IS NULL THEN 'bad_login_time'
            ELSE 'bad_logout_time' END AS reason
FROM t WHERE nf < 8 OR login IS NULL OR logout IS NULL
"""

PLAY_REJECTS_SQL = f"""
SELECT line_id, file_name, line_no, value, 'too_few_fields' AS reason
FROM play_log WHERE line_no <> 0 AND len({_SPLIT}) < 3
"""

RATING_REJECTS_SQL = f"""
SELECT line_id, file_name, line_no, value, 'too_few_fields' AS reason
FROM rating_log WHERE len({_SPLIT}) < 3
"""

LOG_INGEST_REPORT_SQL = f"""
WITH a AS (
  SELECT 'session_log' AS log_name, file_name, false AS header,
         line_id IN (SELECT line_id FROM ({PARSED_SESSIONS_SQL})) AS good FROM session_log
  UNION ALL
  SELECT 'play_log', file_name, line_no = 0,
         line_id IN (SELECT line_id FROM ({PARSED_PLAYS_SQL})) FROM play_log
  UNION ALL
  SELECT 'rating_log', file_name, false,
         line_id IN (SELECT line_id FROM ({PARSED_RATINGS_SQL})) FROM rating_log
)
SELECT log_name, file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(header) AS BIGINT) AS headers, CAST(count_if(good) AS BIGINT) AS accepted,
       CAST(count_if(NOT header AND NOT good) AS BIGINT) AS rejected
FROM a GROUP BY log_name, file_name
"""
