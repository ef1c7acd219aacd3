"""From raw documents to packed training windows, stage by stage.

Each stage takes the documents that the stage before it kept, as a table, and
returns documents again; the last one returns packed pieces. The first stage
numbers the rows, because ids can be missing or repeated; the others tell
documents apart by that number. Decisions are joined to whole documents kept in
one column, so other columns may have any name but ROW.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language, mixing, near_duplicates, packing, repeats
from tidewater.session import scratch_path
from tidewater.sources.tables import table_path

# The number of a row, in the order of reading. An input column of this name is replaced.
ROW = "_corpus_row"


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one column ``doc``, beside its number."""
    return docs.select(ROW, F.struct("*").alias("doc"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and label the rest with their language.

    Where no document has a label to learn from, ``lang`` stays as it is. Adds
    the column ROW, which stays as it is once the stage's result is written.
    """
    samples = language.learn_samples(docs.select("doc_id", "text", "lang").where(
        "lang is not null and text is not null"))
    whole = docs.drop(ROW).select(F.struct("*").alias("doc"))
    if samples:
        whole = (language.identify_languages(whole, samples, "doc.text")
                 .where(F.col("lang_pred") != language.UNKNOWN)
                 .select(F.col("doc").withField("lang", F.col("lang_pred")).alias("doc")))
    else:
        whole = whole.where(F.col("doc.text").rlike(r"\p{L}"))
    return whole.select("doc.*", F.monotonically_increasing_id().alias(ROW))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    groups = near_duplicates.link_near_duplicates(docs, ROW)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(ROW))
    return docs.join(gone, ROW, "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents left without a word go."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    left = repeats.remove_repeats(docs.select(ROW, "text", others.alias("doc")), ROW, carried="doc")
    kept = F.col("kept").cast("string")
    # A cut inside a letter leaves half of it, which goes too.
    text = F.coalesce(F.try_validate_utf8(kept), F.translate(F.make_valid_utf8(kept), "�", ""))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return (left.select("carried", text.alias("text"))
            .where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .select(*(new.get(c, F.col("carried").getField(c)).alias(c) for c in docs.columns)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    copies = mixing.mix_sources(docs, doc_id=ROW).where("copies > 0").select(
        F.col("doc_id").alias(ROW), "copies")
    return (_whole(docs).join(copies, ROW)
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc.*"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into windows of at most 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"],
                                                     "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading each result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
