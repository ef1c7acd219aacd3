"""Word counts: exact, heavy hitters in bounded memory, and vocabulary size."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.strings import ascii_whitespace_tokens
from tidewater.session import ship_package

ship_package()


def tokens(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per case-folded token (column ``word``), line repeats included.

    Lines split on ASCII whitespace (see ``ascii_whitespace_tokens``); each
    token is lower-cased with Unicode full case mapping, so ``İ`` becomes
    ``i`` plus a combining dot and a final sigma becomes ``ς``.
    """
    return (lines.select(F.explode(ascii_whitespace_tokens(col)).alias("token"))
            .select(F.lower("token").alias("word")))


def word_frequency(lines: DataFrame, col: str = "value", keep_empty: bool = True) -> DataFrame:
    """``(word, count)`` per distinct lower-cased token.

    Plans as explode, partial hash aggregate, exchange on ``word``, final
    aggregate: a frequent word is pre-counted in every task before the
    shuffle, so skewed vocabularies do not overload one reducer.
    """
    words = tokens(lines, col)
    if not keep_empty:
        words = words.where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_index(lines: DataFrame, document: str, line_no: str, col: str = "value") -> DataFrame:
    """Where each lower-cased word stands: word, document, count and line_nos, ascending.

    Words are counted per line first, so a frequent word reaches its group once
    for each line that holds it.
    """
    found = (lines.select(document, line_no, F.explode(ascii_whitespace_tokens(col)).alias("token"))
             .where("token <> ''").groupBy(F.lower("token").alias("word"), document, line_no)
             .agg(F.count(F.lit(1)).alias("count")))
    return found.groupBy("word", document).agg(
        F.sum("count").alias("count"), F.sort_array(F.collect_list(line_no)).alias("line_nos"))


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_word_index(index: DataFrame, path: str, buckets: int = 256) -> None:
    """Write an index in ``buckets`` folders by hash of the word; fails if ``path`` exists.

    Words are in order within a folder, so that ``look_up`` reads one folder and
    there only the row groups that may hold the word.
    """
    (index.withColumn("bucket", _bucket(F.col("word"), buckets))
     .repartitionByRange("bucket", "word", F.xxhash64(*index.columns[:2]))
     .sortWithinPartitions("bucket", "word")
     .write.mode("errorifexists").partitionBy("bucket").parquet(path))


def look_up(spark: SparkSession, path: str, word: str, buckets: int = 256) -> DataFrame:
    """The index rows of one word, in any case; ``buckets`` as when the index was written."""
    wanted = spark.range(1).select(F.lower(F.lit(word)).alias("word")).select(
        "word", _bucket(F.col("word"), buckets).alias("bucket")).first()
    return spark.read.parquet(path).where(
        (F.col("bucket") == wanted["bucket"]) & (F.col("word") == wanted["word"])).drop("bucket")


def keywords(lines: DataFrame, document: str, col: str = "value", count: int = 10) -> DataFrame:
    """The words that tell each document apart from the others.

    A word's score is its occurrences in the document times the logarithm of
    all documents over those that hold it, rounded to 9 decimals. Returns the
    ``count`` best with a score above 0: the document, position (from 1), word,
    count, files and score. Ties go by word in byte order.

    The counts per document and word are dealt by word once; the documents that
    hold a word are its rows there, so nothing is joined.
    """
    total = lines.agg(F.count_distinct(document)).scalar()
    words = (lines.select(document, F.explode(ascii_whitespace_tokens(col)).alias("token"))
             .where("token <> ''").groupBy(document, F.lower("token").alias("word"))
             .agg(F.count(F.lit(1)).alias("count")))
    files = F.count(F.lit(1)).over(Window.partitionBy("word"))
    score = F.round(F.col("count") * F.log(total / F.col("files")), 9)
    best = Window.partitionBy(document).orderBy(F.desc("score"), "word")
    return (words.withColumn("files", files).where(F.col("files") < total)
            .withColumn("score", score).where("score > 0")
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= count)
            .select(document, "position", "word", "count", "files", "score"))


def vocabulary_size(lines: DataFrame, col: str = "value", rsd: float = 0.0075) -> DataFrame:
    """One row: exact ``tokens`` and HyperLogLog++ ``distinct_est`` of words.

    Memory is one sketch of 2^15 registers per task whatever the corpus
    size; its standard error of about 0.6% puts a 2% miss beyond three
    standard errors.
    """
    return tokens(lines, col).agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).alias("distinct_est"))


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary over batches of words.

    Each batch is counted, merged into the running summary, and cut back to
    ``capacity`` counters by subtracting the (capacity+1)-th largest count.
    The summary undercounts any word by at most (words seen)/(capacity+1).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["word"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"word": summary.index.astype(object),
                            "count_est": summary.values.astype("int64")})
    return run


def approx_top_words(lines: DataFrame, k: int = 100, error: float = 0.0005,
                     col: str = "value") -> DataFrame:
    """The ``k`` most frequent words with counts that are off by at most ``error`` T.

    T is the token total. Every partition keeps a Misra-Gries summary of
    ``1/error`` counters; summaries are added up by word across partitions,
    so the total undercount of a word stays within ``error`` T. Memory per
    task is bounded by the summary size, not by the vocabulary.
    """
    capacity = int(1.0 / error)
    summaries = tokens(lines, col).mapInPandas(
        _misra_gries(capacity), "word string, count_est long")
    merged = summaries.groupBy("word").agg(F.sum("count_est").alias("count_est"))
    return merged.orderBy(F.desc("count_est"), "word").limit(k)
