"""Small hand-derived cases, including odd rows, for the operators."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions import strings
from tidewater.operators import activity, cells, clean, order, reshape, stats, words
from tidewater.plans import clinical
from tidewater.sources import logs, sinks, text


def _lines(spark, values, file_name="f.txt"):
    rows = [(i, file_name, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string")


def test_word_tokens_follow_java_split(spark):
    df = _lines(spark, ["Red fox red", " fox, RED ", "", "   ", "a b\tC\r", "ΟΔΟΣ İ"])
    got = {r["word"]: r["count"] for r in words.word_frequency(df).collect()}
    assert got == {"red": 3, "": 2, "fox": 1, "fox,": 1, "a b": 1, "c": 1,
                   "οδος": 1, "i̇": 1}


def test_longest_session_per_user(spark):
    logs_ = [
        "u1,x,x,x,x,2024-03-02 09:00:00,x,2024-03-02 11:00:00",
        "u1,x,x,x,x,2024-03-01 09:00:00,x,2024-03-01 11:00:00",
        "u1,x,x,x,x,2024-03-03 09:00:00,x,2024-03-03 09:30:00",
        "u2,x,x,x,x,2024-03-01 23:30:00,x,2024-03-02 00:30:00.5",
        "u3,x,x,x,x,2024-03-01 10:00:00,x,2024-03-01 10:00:00",
        "u3,x,x,x,x,2024-03-01 10:00:00,x,2024-03-01 09:00:00",
        "user,session,ip,device,pages,login,status,logout",
        "u4,x,x,x,x,2024-02-30 10:00:00,x,2024-03-01 09:00:00",
        "",
    ]
    c = logs.classify_session_lines(_lines(spark, logs_))
    best = {r["user_id"]: r for r in activity.longest_session(c.where("reason is null")).collect()}
    assert best["u1"]["login"] == "2024-03-01 09:00:00" and best["u1"]["duration_ms"] == 7200000
    assert best["u2"]["duration_ms"] == 3600500
    assert best["u3"]["login"] is None and best["u3"]["duration_ms"] is None
    assert set(best) == {"u1", "u2", "u3"}
    reasons = {r["line_id"]: r["reason"] for r in logs.rejected(c).collect()}
    assert reasons == {6: "bad_login_time", 7: "bad_login_time", 8: "too_few_fields"}
    top = activity.top_session_users(activity.longest_session(c.where("reason is null")))
    assert [r["user_id"] for r in top.collect()] == ["u1"]


def test_plays_share_key_space_and_flags(spark):
    plays = _lines(spark, ["user,track,shared,radio,skip", "7,20,1,1,0", "7,20,0,1,1",
                           "8, 7 ,1,0,0", "9,20,0,2,0", "9,30,0,,", "1,2", "5,5,yes,x,1\r"])
    rows = logs.play_rows(plays)
    counts = {r["key"]: r["count"] for r in activity.play_share_counts(rows).collect()}
    assert counts == {"20": 3, "30": 1, "7": 2, "8": 1, "5": 1}
    flagged = rows.where(F.col("radio").isNotNull() & F.col("skip").isNotNull())
    report = {(r["track_id"], r["line"]): (r["label"], r["value"])
              for r in activity.radio_skip_report(flagged).collect()}
    assert report[("20", 1)] == ("20", 3)
    assert report[("20", 2)] == ("Total Radio Count", 3)
    assert report[("20", 3)] == ("Skip Count", 2)
    assert report[("7", 1)] == ("7", 0) and report[("7", 3)] == ("Skip Count", 2)
    stats_ = {r["track_id"]: (r["plays"], r["listeners"], r["shares"])
              for r in activity.track_listener_stats(rows).collect()}
    assert stats_["20"] == (3, 2, 1) and stats_["30"] == (1, 1, 0) and stats_["7"] == (1, 1, 1)


def test_rating_lookup_and_current_rating(spark):
    lines = _lines(spark, ["1,31,4.0,10", "1,31,3.5,20", "01,31,1.0,5", "1,32,5.0", "1,31"])
    rows = logs.rating_rows(lines)
    out = activity.rating_lookup(rows, "1", "31").collect()
    assert [(r["key"], r["value"]) for r in out] == [
        ("User ID: 1", "Recommended Movie: 31, Rating: 3.5")]
    assert activity.rating_lookup(rows, "2", "31").count() == 0
    stats_ = {r["movie_id"]: r for r in activity.movie_rating_stats(rows).collect()}
    assert stats_["31"]["raters"] == 2 and stats_["31"]["max_rating"] == 3.5


def test_rating_text_rules(spark):
    lines = _lines(spark, ["1,1,4", "1,2, 3.5", "1,3,6.0", "1,4,NaN", "1,5,five", "1,6,",
                           "1,7,2.25", "1,8,0.5,x"])
    got = {r["movie_id"]: (r["rating"], r["rated_at"]) for r in logs.rating_rows(lines).collect()}
    assert got["1"][0] == 4.0 and got["2"][0] == 3.5
    assert all(got[m][0] is None for m in ("3", "4", "5", "7"))
    assert "6" not in got
    assert got["8"] == (0.5, None)


def test_outer_merge_null_keys_match_and_duplicates_multiply(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, 3)], "a long, b long")
    right = spark.createDataFrame([(1, None)] * 3 + [(4, 4)], "a long, b long")
    assert reshape.outer_merge(left, right).count() == 8


def test_posts_reshape_steps(spark):
    posts = spark.createDataFrame(
        [(0, "Photo", 10), (1, "Status", 30), (2, "Link", None), (3, "Video", 20),
         (4, "Photo", 5)], "row_id long, Type string, like long")
    photos = clean.subset_by_value(posts, "Type", "Photo")
    videos = clean.subset_by_value(posts, "Type", "Video")
    assert sorted(r[0] for r in reshape.outer_merge(photos, videos).collect()) == [0, 3, 4]
    desc = order.number_rows(posts, [F.col("like").desc_nulls_last(), F.col("row_id")])
    assert [r["row_id"] for r in desc.orderBy("position").collect()] == [1, 3, 0, 4, 2]
    assert reshape.transpose(posts, "row_id").count() == 15
    wide = reshape.pivot_category(posts, "Type", ["Link", "Photo", "Status", "Video"])
    long = reshape.melt(clean.fill_missing(wide, "false", ["Link", "Photo", "Status", "Video"]),
                        ["Link", "Photo", "Status", "Video"], ["row_id"])
    assert long.count() == 20 and long.where("value <> 'false'").count() == 5


def test_heart_cleaning_keeps_negative_text(spark):
    rows = [
        (1, 50.0, 1.0, 2.0, 120.0, 200.0, 0.0, 0.0, 160.0, 0.0, 0.0, 1.0, "0", "3", 0),
        (2, 61.0, 0.0, 4.0, 140.0, 260.0, 0.0, 2.0, 120.0, 1.0, 2.0, 2.0, "3", "7", 2),
        (3, 45.0, 1.0, 3.0, 130.0, 210.0, 0.0, 0.0, 170.0, 0.0, 0.5, 1.0, "?", "3", 0),
        (4, 58.0, 1.0, 4.0, 150.0, 280.0, 1.0, 2.0, 110.0, 1.0, -1.0, 2.0, "1", "7", 1),
        (5, 52.0, 0.0, 1.0, 125.0, 230.0, 0.0, 0.0, 150.0, 0.0, 1.0, 1.0, "-1", "3", 0),
        (6, float("nan"), 0.0, 1.0, 125.0, 230.0, 0.0, 0.0, 150.0, 0.0, 1.0, 1.0, "1", "3", 0),
    ]
    schema = ", ".join(f"{c} {'string' if c in ('ca', 'thal') else 'long' if c in ('record_id', 'num') else 'double'}"
                       for c in clinical.HEART_COLUMNS)
    raw = spark.createDataFrame(rows, schema)
    profile = {r["column_name"]: r for r in clean.missing_profile(raw, "h").collect()}
    assert profile["ca"]["sentinel_count"] == 1 and profile["age"]["null_count"] == 1
    cleaned = clinical.clean_heart(raw)
    assert sorted(r["record_id"] for r in cleaned.collect()) == [1, 2, 5]
    trimmed = clean.filter_threshold(cleaned, "ca", "<=", 2)
    assert sorted(r["record_id"] for r in trimmed.collect()) == [1, 5]
    again = clinical.clean_heart(cleaned)
    assert sorted(r["record_id"] for r in again.collect()) == [1, 2]


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(0.0, 3.0), (1.0, 3.0), (2.0, 3.0), (10.0, 3.0), (None, None)],
                               "x double, c double")
    h = {(r["column_name"], r["bin"]): r for r in stats.histogram(df, ["x", "c"], bins=5).collect()}
    assert [h[("x", b)]["count"] for b in range(1, 6)] == [2, 1, 0, 0, 1]
    assert h[("c", 1)]["lower"] == 2.5 and h[("c", 5)]["upper"] == 3.5
    assert sum(h[("c", b)]["count"] for b in range(1, 6)) == 4


def test_box_stats_case(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 100)], "v double")
    r = stats.box_stats(df.withColumn("k", F.lit("x")), ["k"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.25, 3.5, 4.75)
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (1.0, 5.0, 1)


def test_min_max_scale_and_constant(spark):
    df = spark.createDataFrame([(10.0,), (15.0,), (30.0,)], "x double")
    assert [r["x"] for r in clean.min_max_scale(df, "x").orderBy("x").collect()] == [0, 0.25, 1]
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert all(r["x"] is None for r in clean.min_max_scale(const, "x").collect())


def test_correlation_constant_and_missing(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, None, 5.0),
                                (4.0, 8.0, 5.0)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["corr"]
           for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None
    assert got[("a", "b")] == pytest.approx(got[("b", "a")]) and got[("a", "b")] > 0.99


def test_cells_families_and_latest(spark):
    changes = spark.createDataFrame(
        [(1, "flight", "create", "finfo", 0), (2, "flight", "create", "fsh", 0),
         (3, "flight", "add", "revenue", 5), (4, "flight", "delete", "revenue", 8),
         (5, "flight", "add", "revenue", 9)],
        "change_id long, table_name string, action string, family string, version long")
    puts = spark.createDataFrame(
        [(1, "2", "finfo:source", "Oslo", 1), (2, "2", "fsh:delay", "5 Min", 1),
         (3, "2", "fsh:delay", "12 Min", 2), (4, "10", "fsh:delay", "3 Min", 1),
         (5, "10", "revenue:rs", "900", 6), (6, "3", "fsh:delay", "unknown", 1),
         (7, "3", "revenue:rs", "1", 3), (8, "3", "FSH:delay", "1", 3), (9, "3", "fsh", "1", 3),
         (10, "3", "revenue:rs", "7", 9), (11, "2", "fsh:delay", "99 Min", 2)],
        "put_id long, row_key string, column_name string, value string, version long")
    c = cells.classify_puts(puts, changes, "flight")
    reasons = {r["put_id"]: r["reason"] for r in c.where("reason is not null").collect()}
    assert reasons == {7: "absent_family", 8: "absent_family", 9: "malformed_column"}
    scan = cells.scan(cells.surviving_puts(c)).collect()
    assert [(r["row_key"], r["family"], r["qualifier"], r["value"]) for r in scan] == [
        ("10", "fsh", "delay", "3 Min"), ("2", "finfo", "source", "Oslo"),
        ("2", "fsh", "delay", "99 Min"), ("3", "fsh", "delay", "unknown"),
        ("3", "revenue", "rs", "7")]
    cat = {(r["family"], r["since_version"]) for r in cells.catalog(changes).collect()}
    assert cat == {("finfo", 0), ("fsh", 0), ("revenue", 9)}
    assert cells.first_integer(F.lit("-3 Min")) is not None


def test_catalog_table_ddl(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS cellsdb LOCATION '{scratch}/db'")
    spark.sql("USE cellsdb")
    try:
        cells.create_table(spark, "flight", ["finfo", "fsh"])
        assert "flight" in cells.list_tables(spark)
        rows = spark.createDataFrame(
            [("2", "finfo", "source", "Oslo", 1), ("2", "fsh", "delay", "5 Min", 1),
             ("2", "fsh", "delay", "12 Min", 2), ("10", "fsh", "delay", "3 Min", 1)],
            "row_key string, family string, qualifier string, value string, version long")
        cells.put_cells(spark, "flight", rows)
        bad = spark.createDataFrame([("10", "revenue", "rs", "900", 1)], rows.schema)
        with pytest.raises(ValueError):
            cells.put_cells(spark, "flight", bad)
        cells.add_family(spark, "flight", "revenue")
        cells.put_cells(spark, "flight", bad)
        assert cells.scan_table(spark, "flight").count() == 4
        cells.drop_family(spark, "flight", "revenue")
        assert cells.scan_table(spark, "flight").count() == 3
        assert [r["row_key"] for r in cells.scan_table(spark, "flight").collect()] == \
            ["10", "2", "2"]
        # Added again, the family starts empty.
        cells.add_family(spark, "flight", "revenue")
        cells.put_cells(spark, "flight", bad.withColumn("value", F.lit("7")))
        assert [r["value"] for r in cells.scan_table(spark, "flight").where(
            "family = 'revenue'").collect()] == ["7"]
        cells.drop_table(spark, "flight")
        assert "flight" not in cells.list_tables(spark)
    finally:
        spark.sql("USE default")


def test_key_value_sink_order_and_existing_folder(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", None), ("é", 1), ("Z", 3)], "k string, v long")
    out = os.path.join(scratch, "kv")
    sinks.write_key_value(df, out, "k", "v")
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert sorted(lines, key=lambda s: s.encode()) == ["Z\t3", "a\t", "b\t2", "é\t1"]
    with pytest.raises(Exception):
        sinks.write_key_value(df, out, "k", "v")


def test_read_lines_skips_each_file_header(spark, scratch):
    folder = os.path.join(scratch, "plays")
    os.makedirs(folder)
    for i in range(3):
        with open(os.path.join(folder, f"p{i}.csv"), "w") as fh:
            fh.write(f"UserId,TrackId,Shared,Radio,Skip\n{i},7,1,1,0\r\n{i},8,0,0,1\n")
    lines = text.read_lines(spark, folder, skip_header=True)
    vals = sorted(r["value"] for r in lines.collect())
    assert len(vals) == 6 and not any(v.startswith("UserId") for v in vals)
    assert any(v.endswith("\r") for v in vals)


def test_split_is_exact_for_odd_sizes(spark):
    for n in (0, 1, 2, 3, 7):
        df = spark.range(n).withColumnRenamed("id", "rid")
        assert order.exact_split(df, "rid").where("is_test").count() == (3 * n + 9) // 10


def test_disjoint_subsets_merge_equals_union(spark, data_root):
    from tidewater.plans import posts
    tables = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(tables, "page_posts.parquet"))
    merged = reshape.outer_merge(clean.subset_by_value(raw, "post_type", "Photo"),
                                 clean.subset_by_value(raw, "post_type", "Video"))
    fast = posts.photo_video_merge(spark, tables)
    assert sorted(merged.collect()) == sorted(fast.collect())


def test_poisson_draws_have_the_right_mean_and_variance(spark):
    for m in (0.5, 3.0, 25.0, 400.0):
        df = spark.range(20000).select(
            stats._uniform(7, F.col("id")).alias("u"),
            stats._uniform(7, F.col("id"), salt=1).alias("u2"))
        d = df.select(stats.poisson_draw(F.col("u"), F.col("u2"), F.lit(m)).alias("w"))
        r = d.agg(F.avg("w").alias("mean"), F.var_samp("w").alias("var"),
                  F.min("w").alias("lo")).first()
        assert abs(r["mean"] - m) < 0.05 * m + 0.05
        assert abs(r["var"] - m) < 0.1 * m + 0.1
        assert r["lo"] >= 0


def test_session_times_are_utc_whatever_the_session_zone(spark):
    line = ["u1,s,x,x,x,2026-03-08 01:30:00,x,2026-03-08 03:30:00"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = logs.session_rows(_lines(spark, line)).select(
            F.unix_millis("login").alias("a"), F.unix_millis("logout").alias("b"),
            "duration_ms").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows[0]["a"] == 1772933400000 and rows[0]["duration_ms"] == 7200000


def test_delimited_readers(spark, scratch):
    from tidewater.sources import delimited
    posts = os.path.join(scratch, "posts.csv")
    with open(posts, "w") as fh:
        fh.write('row_id;Type;like\n0;Photo;10\n1;"Status";30\n2;Link;\n')
    df = delimited.read_delimited(spark, posts)
    assert df.columns == ["row_id", "Type", "like"]
    assert dict(df.dtypes)["like"] in ("int", "bigint")
    assert df.where("like is null").count() == 1
    heart = os.path.join(scratch, "heart.csv")
    with open(heart, "w") as fh:
        fh.write("50,1,?\n61,0,3\n")
    raw = delimited.read_headerless(spark, heart, names=["age", "sex", "ca"])
    assert dict(raw.dtypes)["ca"] == "string"
    assert clean.sentinel_counts(raw).where("column_name = 'ca'").first()["sentinel_count"] == 1


def test_positional_fields(spark):
    lines = _lines(spark, ["a, b ,c,,", "x,y", " p ,q,r,s"])
    out = text.read_fields(lines, {"first": 0, "third": 2, "fourth": 3}, min_fields=3, trim=True)
    got = sorted((r["first"], r["third"], r["fourth"]) for r in out.collect())
    assert got == [("a", "c", None), ("p", "r", "s")]


def test_sort_rows_keeps_missing_last_both_ways(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 9)], "k long, v long")
    assert [r["k"] for r in order.sort_rows(df, ["v"], False).collect()] == [3, 1, 2]
    assert [r["k"] for r in order.sort_rows(df, ["v"], True).collect()] == [1, 3, 2]


def test_casts_and_typed_fill(spark):
    df = spark.createDataFrame([("3.0", None, 1), ("x", "a", None)], "t string, s string, n long")
    loose = clean.cast_columns(df, {"t": "bigint"}, strict=False).collect()
    assert [r["t"] for r in loose] == [3, None]
    with pytest.raises(Exception):
        clean.cast_columns(df, {"t": "bigint"}, strict=True).collect()
    filled = clean.fill_missing(df, False, ["s", "n"]).collect()
    assert filled[0]["s"] == "false" and filled[1]["n"] == 0


def test_nan_is_missing_when_filtering_and_sorting(spark):
    df = spark.createDataFrame([(1, 2.0), (2, float("nan")), (3, None), (4, 9.0)],
                               "id int, v double")
    assert [r.id for r in clean.filter_threshold(df, "v", ">", 1).collect()] == [1, 4]
    found = [r.id for r in order.sort_rows(df, ["v"], ascending=False).collect()]
    assert found[:2] == [4, 1]


def test_integers_do_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("1000",), ("1000\r",), ("1000\n",)], "v string")
    found = [r[0] for r in df.select(strings.integer_or_null("v")).collect()]
    assert found == [1000, None, None]
