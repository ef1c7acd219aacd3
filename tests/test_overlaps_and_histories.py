"""Related items, open sessions, cell table histories and incomplete records, by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from tidewater.operators import cells, clean, concurrency, words
from tidewater.sources import logs


def test_daily_peaks_over_midnight(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)
    rng = random.Random(8)
    rows = []
    for _ in range(150):
        start = rng.choice([0, 24, 48, rng.uniform(0, 120)])
        rows.append((start, start + rng.choice([0, -1, 0.01, 24 - start % 24, rng.uniform(0, 60)])))
    rows.append((300.0, 400.0))
    times = [tuple(base + dt.timedelta(hours=round(h, 6)) for h in r) for r in rows]
    found = concurrency.daily_peaks(spark.createDataFrame(times, "a timestamp, b timestamp"),
                                    "a", "b").collect()
    expected = {}
    for day in range(20):
        midnight = base + dt.timedelta(days=day)
        instants = {midnight} | {a for a, b in times if a < b and 0 <= (a - midnight).total_seconds()
                                 < 86400}
        count = {t: sum(a <= t < b for a, b in times) for t in instants}
        most = max(count.values())
        if most:
            expected[midnight.date()] = (most, min(t for t, n in count.items() if n == most))
    assert {r.day: (r.peak, r.peak_at.astimezone(dt.UTC)) for r in found} == expected
    assert concurrency.daily_peaks(spark.createDataFrame([], "a timestamp, b timestamp"),
                                   "a", "b").count() == 0


def _clashes_by_pairs(rows):
    expected = {}
    for who in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == who and r[2] < r[3]]
        pairs = [[max(r[2], o[2]) for o in own if o[1] != r[1] and r[2] < o[3] and o[2] < r[3]]
                 for r in own]
        if any(pairs):
            expected[who] = (len(own), sum(map(bool, pairs)), min(t for p in pairs for t in p))
    return expected


def test_clashes_of_busy_owners(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)
    rng = random.Random(4)
    rows = []
    for _ in range(260):
        start = rng.choice([0, 1, rng.randrange(0, 60), rng.uniform(0, 60)])
        length = rng.choice([0, -1, 1, 2, rng.uniform(0, 0.5), 40 * (rng.random() < 0.02)])
        rows.append((rng.choice("aaaab") + str(rng.randrange(3)), rng.choice(["", "x", "y"]),
                     base + dt.timedelta(hours=round(start, 6)),
                     base + dt.timedelta(hours=round(start + length, 6))))
    rows += rows[:9]
    rows += [("one", "x", base, base + dt.timedelta(hours=2)), ("one", "x", base, base + dt.timedelta(hours=3)),
             ("touch", "x", base, base + dt.timedelta(hours=1)),
             ("touch", "y", base + dt.timedelta(hours=1), base + dt.timedelta(hours=2))]
    odd = [(None, "x", base, base + dt.timedelta(1)), ("a0", None, base, base + dt.timedelta(9))]
    found = concurrency.clashes(
        spark.createDataFrame(rows + odd, "who string, kind string, a timestamp, b timestamp"),
        "who", "kind", "a", "b").collect()
    expected = _clashes_by_pairs(rows)
    assert len(expected) >= 5 and {
        r.who: (r.intervals, r.clashing, r.first_clash_at.astimezone(dt.UTC)) for r in found} == expected


def test_clashes_reach_over_hours_and_repeats_count_once(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)
    rng = random.Random(6)
    rows = []
    for i in range(900):
        start = base + dt.timedelta(minutes=20 * rng.randrange(90))
        length = rng.choice([10, 20, 50, 90, 400 * (rng.random() < 0.2)])
        rows.append((f"u{rng.randrange(90)}", rng.choice("xxxyz"), start,
                     start + dt.timedelta(minutes=length), i % 7))
    repeated = rows + rows[::3]
    expected = _clashes_by_pairs(set(rows))
    assert 30 < len(expected) < 90 and any(n > m for n, m, _ in expected.values())
    for distinct, expected in ((True, expected), (False, _clashes_by_pairs(repeated))):
        found = concurrency.clashes(
            spark.createDataFrame(repeated, "who string, kind string, a timestamp, b timestamp, id int"),
            "who", "kind", "a", "b", distinct=distinct).collect()
        assert {r.who: (r.intervals, r.clashing, r.first_clash_at.astimezone(dt.UTC))
                for r in found} == expected


CHANGES = [(1, "t", "create", "a", 10), (2, "t", "add", "b", 20), (3, "t", "delete", "b", 30),
           (4, "t", "add", "b", 40), (5, "other", "create", "z", 15), (6, "t", "add", "b", 45)]
PUTS = [(1, "r1", "a:x", "1", 11), (2, "r1", "b:x", "2", 20), (3, "r2", "b:x", "3", 25),
        (4, "r1", "b:x", "4", 35), (5, "r3", "b:y", "5", 40), (6, "r1", "a:x", "6", 50),
        (7, "r1", "a:x", "6", 50), (8, "r1", "A:x", "7", 50), (9, "r3", "b:y", "8", 44)]


@pytest.fixture()
def flight_log(spark):
    puts = spark.createDataFrame(
        PUTS, "put_id long, row_key string, column_name string, value string, version long")
    changes = spark.createDataFrame(
        CHANGES, "change_id long, table_name string, action string, family string, version long")
    return puts, changes


@pytest.fixture()
def database(spark, scratch):
    spark.sql(f"CREATE DATABASE historydb LOCATION '{scratch}/db'")
    spark.sql("USE historydb")
    yield
    spark.sql("USE default")
    spark.sql("DROP DATABASE historydb CASCADE")


def test_a_family_added_again_starts_empty(flight_log):
    found = cells.scans_over_time(*flight_log, "t").collect()
    assert {tuple(r) for r in found} == {
        (10, "a", 0, 0), (20, "a", 1, 1), (20, "b", 1, 1), (30, "a", 1, 1), (40, "a", 1, 1),
        (40, "b", 1, 1), (45, "a", 1, 1), (45, "b", 1, 1), (50, "a", 1, 1), (50, "b", 1, 1)}


def test_history_gives_every_earlier_scan(flight_log):
    puts, changes = flight_log
    history = cells.cell_history(puts, changes, "t").cache()
    for version in (10, 11, 20, 25, 29, 30, 35, 40, 44, 45, 50, 60):
        until = F.col("version") <= version
        then = cells.classify_puts(puts.where(until), changes.where(until), "t")
        assert cells.scan_as_of(history, version).collect() == cells.scan(
            cells.surviving_puts(then)).collect(), version
    history.unpersist()


def test_replayed_table_equals_the_latest_scan(spark, flight_log, database):
    puts, changes = flight_log
    cells.replay(spark, "replayed", puts, changes, "t")
    found = [tuple(r) for r in cells.scan_table(spark, "replayed").collect()]
    latest = cells.scan(cells.surviving_puts(cells.classify_puts(puts, changes, "t")))
    assert found == [tuple(r) for r in latest.collect()] == [
        ("r1", "a", "x", "6", 50), ("r3", "b", "y", "8", 44)]
    assert cells.table_families(spark, "replayed") == ["a", "b"]


def test_compaction_keeps_the_scan_and_takes_later_puts(spark, flight_log, database):
    puts, changes = flight_log
    valid = cells.classify_puts(puts, changes, "t").where("reason is null")
    cells.create_table(spark, "cells", ["a", "b"])
    for batch in (0, 1):
        cells.put_cells(spark, "cells", valid.where(F.col("put_id") % 2 == batch))
    live = cells.catalog(changes).where("table_name = 't'")
    before = spark.table("cells").count()
    old = cells.compact_table(spark, "cells", live)
    scan = cells.scan_table(spark, "cells").collect()
    assert [r.value for r in scan] == ["6", "8"] and spark.table("cells").count() == 2
    assert spark.table(old).count() == before
    cells.compact_table(spark, "cells", live)
    assert cells.scan_table(spark, "cells").collect() == scan
    cells.put_cells(spark, "cells", spark.createDataFrame(
        [("r1", "a", "x", "9", 60)],
        "row_key string, family string, qualifier string, value string, version long"))
    assert [r.value for r in cells.scan_table(spark, "cells").collect()] == ["9", "8"]


def test_word_index_reads_one_bucket(spark, scratch):
    rows = [("a", 0, "The cat the\tCAT"), ("a", 2, "the end"), ("b", 1, "a dog"), ("b", 3, " "), ("a", 1, "")]
    index = words.word_index(spark.createDataFrame(rows, "file string, line long, value string"),
                             "file", "line")
    found = {(r.word, r.file): (r["count"], r.line_nos) for r in index.collect()}
    assert found == {("the", "a"): (3, [0, 2]), ("cat", "a"): (2, [0]), ("end", "a"): (1, [2]),
                     ("a", "b"): (1, [1]), ("dog", "b"): (1, [1])}
    words.write_word_index(index, f"{scratch}/index", buckets=8)
    for word in ("THE", "dog", "absent"):
        rows = words.look_up(spark, f"{scratch}/index", word, buckets=8)
        assert {(r.word, r.file): (r["count"], r.line_nos) for r in rows.collect()} == {
            k: v for k, v in found.items() if k[0] == word.lower()}
        assert "PartitionFilters: [isnotnull(bucket" in rows._jdf.queryExecution().toString()


def test_word_index_lists_repeated_lines_once(spark):
    rows = [("a", 7, "x X"), ("a", 7, "x"), ("a", 3, "x"), ("a", None, "x"), (None, 5, "x"), ("b", 1, None),
            ("b", None, "y")]
    index = words.word_index(spark.createDataFrame(rows, "file string, line long, value string")
                             .repartition(4), "file", "line")
    assert {(r.word, r.file): (r["count"], r.line_nos) for r in index.collect()} == {
        ("x", "a"): (5, [3, 7]), ("x", None): (1, [5]), ("y", "b"): (1, [])}


def test_keywords_leave_out_words_of_every_file(spark):
    rows = [("a", "the Cat cat"), ("a", "the dog"), ("b", "THE dog"), ("c", "the  bird"), ("d", "the")]
    found = words.keywords(spark.createDataFrame(rows, "file string, value string"), "file")
    assert {tuple(r) for r in found.collect()} == {
        ("a", 1, "cat", 2, 1, round(2 * math.log(4), 9)), ("a", 2, "dog", 1, 2, round(math.log(2), 9)),
        ("b", 1, "dog", 1, 2, round(math.log(2), 9)), ("c", 1, "bird", 1, 1, round(math.log(4), 9))}


def test_keywords_of_repeated_lines_and_lines_without_a_file(spark):
    rows = [("a", "Cat"), ("a", "cat"), ("a", None), ("b", "dog"), ("c", ""), (None, "cat"), (None, "owl")]
    found = words.keywords(spark.createDataFrame(rows, "file string, value string"), "file")
    assert {tuple(r) for r in found.collect()} == {
        ("a", 1, "cat", 2, 2, round(2 * math.log(3 / 2), 9)), ("b", 1, "dog", 1, 1, round(math.log(3), 9)),
        (None, 1, "owl", 1, 1, round(math.log(3), 9)), (None, 2, "cat", 1, 2, round(math.log(3 / 2), 9))}


def test_times_do_not_depend_on_the_session_zone(spark):
    lines = spark.createDataFrame(
        [(i, "f", i, f"u,s,,,,2026-03-08 0{h}:30:00,,2026-03-08 0{h + 1}:30:00") for i, h in
         enumerate((1, 2))], "line_id long, file_name string, line_no long, value string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r.duration_ms for r in logs.session_rows(lines).collect()] == [3_600_000] * 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_scaling_skips_nan(spark):
    rows = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,), (None,)], "x double")
    assert [r.x for r in clean.min_max_scale(rows, "x").collect()] == [0.0, None, 1.0, None]
