"""Session, listening and rating analytics over the parsed log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Labels of the second and third report line of the radio and skip report.
TOTAL_RADIO_LABEL = "Total Radio Count"
SKIP_COUNT_LABEL = "Skip Count"


def longest_session(sessions: DataFrame) -> DataFrame:
    """Per user: the login and logout texts of the longest positive session.

    ``sessions`` holds ``user_id``, ``login``, ``login_text``,
    ``logout_text`` and ``duration_ms``. Ties go to the earliest login
    time, then to the smaller texts, so repeated lines change nothing. A user
    without a positive session keeps a row with NULLs. One aggregate: a
    partial minimum per task, then one row per user after the exchange.
    """
    best = F.min(F.when(
        F.col("duration_ms") > 0,
        F.struct(
            (-F.col("duration_ms")).alias("neg_ms"),
            F.col("login").alias("login_ts"),
            F.col("login_text").alias("login"),
            F.col("logout_text").alias("logout"),
        )))
    return (sessions.groupBy("user_id").agg(best.alias("b"))
            .select("user_id", F.col("b.login").alias("login"),
                    F.col("b.logout").alias("logout"),
                    (-F.col("b.neg_ms")).alias("duration_ms")))


def top_session_users(longest: DataFrame) -> DataFrame:
    """Users whose longest session equals the overall longest, ties included.

    The maximum is a scalar subquery: computed once and used as a constant,
    with no join and no unpartitioned window.
    """
    top = longest.select(F.max("duration_ms")).scalar()
    return longest.where(F.col("duration_ms") == top)


def session_duration_stats(sessions: DataFrame) -> DataFrame:
    """Per user: distinct sessions, positive ones, and their total, mean, max.

    Rows equal in user, session, login and logout count once.
    """
    distinct = sessions.select("user_id", "session_id", "login", "logout",
                               "duration_ms").dropDuplicates(
        ["user_id", "session_id", "login", "logout"])
    pos = F.when(F.col("duration_ms") > 0, F.col("duration_ms"))
    return distinct.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(pos).alias("positive_sessions"),
        F.coalesce(F.sum(pos), F.lit(0)).cast("bigint").alias("total_ms"),
        F.avg(pos).alias("mean_ms"),
        F.max(pos).alias("max_ms"))


def approx_duration_quantiles(sessions: DataFrame, quantiles=(0.5, 0.9, 0.99),
                              accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of positive durations: ``quantile``, ``n``, ``value_ms``.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error
    is at most n/accuracy.
    """
    pos = sessions.where(F.col("duration_ms") > 0)
    agg = pos.agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx("duration_ms", list(quantiles), accuracy).alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    # Without a positive duration there is no array; each quantile keeps its row, without a value.
    none = F.array(*[F.lit(None).cast(dict(sessions.dtypes)["duration_ms"])] * len(quantiles))
    return agg.select(
        F.inline(F.arrays_zip(qs.alias("quantile"), F.coalesce("v", none).alias("value_ms"))),
        "n").select("quantile", "n", F.col("value_ms").cast("bigint").alias("value_ms"))


def weekly_retention(events: DataFrame, user: str, at: str) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later one.

    Weeks run from Monday 00:00 UTC. One row per first_week (its Monday) and
    weeks_later with an active user: new_users, active_users and retention,
    their share. A user's events shrink to one row per week before users are
    compared.
    """
    day = F.floor(F.unix_seconds(at) / 86_400)
    # Day 0 is a Thursday, so the Monday of its week is day -3.
    monday = (day - F.pmod(day + 3, F.lit(7))).cast("int")
    weeks = events.where(F.col(user).isNotNull() & F.col(at).isNotNull()).select(
        user, monday.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy(user))
    active = (weeks.withColumn("first", first)
              .groupBy("first", ((F.col("week") - F.col("first")) / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # All new users are active in their first week, and no later week has more of them.
    new = F.max("active_users").over(Window.partitionBy("first"))
    return active.withColumn("new_users", new).select(
        F.date_from_unix_date("first").alias("first_week"), "weeks_later", "new_users",
        "active_users", (F.col("active_users") / F.col("new_users")).alias("retention"))


def play_share_counts(plays: DataFrame) -> DataFrame:
    """One merged key space: +1 for the track of every play, +1 for the user of a share.

    User ``7`` and track ``7`` add into the same key.
    """
    keys = F.when(F.col("shared"), F.array("track_id", "user_id")).otherwise(
        F.array("track_id"))
    return (plays.select(F.explode(keys).alias("key"))
            .groupBy("key").agg(F.count(F.lit(1)).alias("count")))


def radio_skip_report(plays: DataFrame) -> DataFrame:
    """Three report lines per track: ones and zeros counted across both flags.

    ``plays`` must hold only lines whose radio and skip are integers. Line 1
    is (track, ones), line 2 (``Total Radio Count``, ones), line 3
    (``Skip Count``, zeros).
    """
    ones = F.count_if(F.col("radio") == 1) + F.count_if(F.col("skip") == 1)
    zeros = F.count_if(F.col("radio") == 0) + F.count_if(F.col("skip") == 0)
    per_track = plays.groupBy("track_id").agg(ones.alias("ones"), zeros.alias("zeros"))

    def line(no, label, value):
        return F.struct(F.lit(no).alias("line"), label.alias("label"), value.alias("value"))

    lines = F.array(line(1, F.col("track_id"), F.col("ones")),
                    line(2, F.lit(TOTAL_RADIO_LABEL), F.col("ones")),
                    line(3, F.lit(SKIP_COUNT_LABEL), F.col("zeros")))
    return per_track.select("track_id", F.inline(lines))


def track_listener_stats(plays: DataFrame) -> DataFrame:
    """Per track: plays, distinct listeners (exact), shares."""
    return plays.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_if(F.col("shared")).alias("shares"))


def approx_track_listeners(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per track: exact plays and a HyperLogLog++ estimate of listeners."""
    return plays.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct("user_id", rsd).alias("listeners_est"))


def track_radio_skip_stats(plays: DataFrame) -> DataFrame:
    """Per track plus one total row: plays, radio plays, skips counted apart.

    ``plays`` must hold only rows with non-NULL radio and skip. ``rollup``
    computes the per-track rows and the total in the same aggregation.
    """
    return (plays.rollup("track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("radio") == 1).alias("radio_plays"),
        F.count_if(F.col("skip") == 1).alias("skips"),
        F.grouping("track_id").alias("_g"))
        .select("track_id", (F.col("_g") == 1).alias("is_total"),
                "plays", "radio_plays", "skips"))


def user_listening_profile(plays: DataFrame) -> DataFrame:
    """Per listener: plays, distinct tracks, shares, radio plays, skips, skip rate."""
    return plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("tracks"),
        F.count_if(F.col("shared")).alias("shares"),
        F.count_if(F.col("radio") == 1).alias("radio_plays"),
        F.count_if(F.col("skip") == 1).alias("skips"),
        F.try_divide(F.count_if(F.col("skip") == 1).cast("double"),
                     F.count("skip")).alias("skip_rate"))


# A rating time too old to occur: where a missing time sorts.
_NO_TIME = -(2 ** 58)


def current_ratings(ratings: DataFrame) -> DataFrame:
    """The current rating of each (user, movie): latest ``rated_at``, then higher rating.

    A NULL ``rated_at`` counts as the oldest. Rows with NULL rating are ignored.
    Time and rating are packed into one orderable long (epoch seconds times
    16 plus twice the rating, which is a whole number from 1 to 10), so the
    pick is a hash aggregation of one fixed-width value, pre-aggregated in
    every task before the shuffle.
    """
    seconds = F.coalesce(F.unix_seconds("rated_at"), F.lit(_NO_TIME))
    packed = seconds * 16 + (F.col("rating") * 2).cast("long")
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("user_id", "movie_id").agg(F.max(packed).alias("_k"))
            .select("user_id", "movie_id",
                    (F.pmod(F.col("_k"), F.lit(16)) / 2.0).alias("rating")))


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: raters with a current rating, and mean, min, max of those ratings."""
    return current_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("raters"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"))


def rating_lookup(fields: DataFrame, user: str = "1", movie: str = "31") -> DataFrame:
    """The labelled line for one (user, movie): the smallest matching rating text.

    ``fields`` holds ``user_id``, ``movie_id`` and ``rating_text`` compared as
    untrimmed text. No match gives no rows.
    """
    hit = fields.where((F.col("user_id") == user) & (F.col("movie_id") == movie))
    return (hit.groupBy("user_id", "movie_id").agg(F.min("rating_text").alias("r"))
            .select(F.concat(F.lit("User ID: "), "user_id").alias("key"),
                    F.concat(F.lit("Recommended Movie: "), "movie_id",
                             F.lit(", Rating: "), "r").alias("value")))
