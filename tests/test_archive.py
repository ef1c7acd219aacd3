"""The session archive under late, repeated and failed deliveries."""

from __future__ import annotations

import pytest

from tidewater.sources import archive


def lines(spark, *files):
    """Session lines made up for the test; a day of None gives an invalid line."""
    rows = [(f"u{u}", f, n, day) for f, *days in files for n, (u, day) in enumerate(days)]
    return spark.createDataFrame(
        [(n, f, n, f"{u},s,,,,2026-03-{day} 23:59:59,,2026-03-30 00:00:00" if day else "bad")
         for u, f, n, day in rows], "line_id long, file_name string, line_no long, value string")


def days(spark, path):
    found = archive.sessions_by_day(archive.archived_sessions(spark, path)).collect()
    return {r.day.day: (r.sessions, r.users, r.files) for r in found}


def test_deliveries_replace_their_files(spark, scratch):
    path = f"{scratch}/archive"
    archive.create_archive(spark, path)
    assert days(spark, path) == {}
    first = lines(spark, ("a", (1, 10), (1, 10), (2, 11)), ("b", (1, 10), (3, None)))
    archive.deliver(spark, path, first)
    archive.deliver(spark, path, first)
    assert days(spark, path) == {10: (3, 1, 2), 11: (1, 1, 1)}
    archive.deliver(spark, path, lines(spark, ("a", (4, 12)), ("c", (5, 10))))
    assert days(spark, path) == {10: (2, 2, 2), 12: (1, 1, 1)}
    assert archive.archived_rejects(spark, path).count() == 1
    archive.deliver(spark, path, lines(spark, ("b", (1, None))))
    assert days(spark, path) == {10: (1, 1, 1), 12: (1, 1, 1)}
    with pytest.raises(Exception):
        archive.create_archive(spark, path)


def test_a_delivery_that_fails_midway_changes_nothing(spark, scratch, monkeypatch):
    path = f"{scratch}/archive"
    archive.create_archive(spark, path)
    archive.deliver(spark, path, lines(spark, ("a", (1, 10))))
    with monkeypatch.context() as broken:
        def fail(_):
            raise OSError("lost")
        broken.setattr(archive.logs, "rejected", fail)
        with pytest.raises(OSError):
            archive.deliver(spark, path, lines(spark, ("a", (2, 11)), ("b", (2, 11))))
    assert days(spark, path) == {10: (1, 1, 1)}
    archive.deliver(spark, path, lines(spark, ("a", (2, 11)), ("b", (2, 11))))
    assert days(spark, path) == {11: (2, 1, 2)}
