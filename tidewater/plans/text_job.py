"""Command-line entry point for the five text jobs.

    python -m tidewater.plans.text_job JOB INPUT OUTPUT [--user U --movie M]

JOB is one of ``word_frequency``, ``longest_session``, ``rating_lookup``,
``play_share_counts`` and ``radio_skip_report``. INPUT is a file or folder
of text files (play files start with a header line each); OUTPUT is a new
folder of ``key<TAB>value`` text files, sorted, and must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import activity, words
from tidewater.session import build_session
from tidewater.sources import logs
from tidewater.sources.sinks import write_key_value
from tidewater.sources.text import read_lines

JOBS = ("word_frequency", "longest_session", "rating_lookup", "play_share_counts",
        "radio_skip_report")


def _lines(spark: SparkSession, path: str, skip_header: bool = False) -> DataFrame:
    """Lines with the columns the log parsers expect (ids local to this run)."""
    return read_lines(spark, path, skip_header=skip_header).select(
        F.monotonically_increasing_id().alias("line_id"), "file_name",
        F.lit(None).cast("long").alias("line_no"), "value")


def run_text_job(spark: SparkSession, job: str, input_path: str, output_path: str,
                 user: str = "1", movie: str = "31") -> None:
    """Run one text job from ``input_path`` to ``output_path``."""
    if job == "word_frequency":
        out = words.word_frequency(read_lines(spark, input_path))
        write_key_value(out, output_path, "word", "count")
    elif job == "longest_session":
        c = logs.classify_session_lines(_lines(spark, input_path))
        best = activity.longest_session(c.where(F.col("reason").isNull()))
        write_key_value(best, output_path, "user_id", F.concat_ws(",", "login", "logout"))
    elif job == "rating_lookup":
        rows = logs.rating_rows(_lines(spark, input_path))
        write_key_value(activity.rating_lookup(rows, user, movie), output_path, "key", "value")
    elif job in ("play_share_counts", "radio_skip_report"):
        c = logs.classify_play_lines(_lines(spark, input_path, skip_header=True), header_col=None)
        plays = logs.accepted(c, logs.PLAY_COLUMNS)
        if job == "play_share_counts":
            write_key_value(activity.play_share_counts(plays), output_path, "key", "count")
        else:
            flagged = plays.where(F.col("radio").isNotNull() & F.col("skip").isNotNull())
            write_key_value(activity.radio_skip_report(flagged), output_path, "label", "value",
                            order=["track_id", "line"])
    else:
        raise ValueError(f"unknown job {job!r}; expected one of {', '.join(JOBS)}")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one text job."""
    parser = argparse.ArgumentParser(prog="tidewater.plans.text_job",
                                     description="Run one text job.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--user", default="1")
    parser.add_argument("--movie", default="31")
    args = parser.parse_args(argv)
    spark = build_session(f"tidewater-{args.job}")
    run_text_job(spark, args.job, args.input, args.output, args.user, args.movie)
    return 0


if __name__ == "__main__":
    sys.exit(main())
