"""Packing documents into training windows with the sum-of-squares rule.

A document's ids are cut into full windows and one tail. Tails are placed
online: each goes to the fill level that keeps the squared counts of partly
filled windows smallest, which spreads open windows over all levels, so that
nearly every later tail finds one it completes. What is still open in the end
is filled up by cutting documents, and the rest becomes windows whose length is
a power of two, so nothing is padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.common import slices
from tidewater.llm.tokens import SLICE_BYTES, word_coder
from tidewater.sources.tables import table_path

WINDOW = 1024
# Windows that a task keeps open; beyond that, they are filled up by cutting documents.
MOST_OPEN = 4096
COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


class Piece(NamedTuple):
    """Neighbouring ids of one document, from ``start`` on."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class Windows:
    """Windows of ``size`` tokens; open ones are kept by fill level, full ones become rows."""

    def __init__(self, size: int, first: int = 0):
        self.size, self.number = size, first
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size + 1)]
        self.rows: list[tuple] = []

    def _close(self, window: list[Piece]) -> None:
        offset = 0
        for p in window:
            self.rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids), p.doc_tokens,
                              self.number, offset))
            offset += len(p.ids)
        self.number += 1

    def _level(self, length: int) -> int:
        """The fill level that a piece joins; 0 is a new window.

        Moving a window from level h to h + length changes the sum of squared
        counts by 2 (count[h + length] - count[h]) + 2. New windows start at
        level 0 and full ones leave, so neither level counts. Ties go to the
        fuller window.
        """
        counts, levels = self.counts, self.size - length + 1
        cost = counts[length:] - counts[:levels]
        cost[-1] -= 1
        cost = np.where(counts[:levels] > 0, cost, np.iinfo(np.int64).max)
        cost[0] = counts[length] + 1
        return levels - 1 - int(np.argmin(cost[::-1]))

    def place(self, piece: Piece) -> None:
        length = len(piece.ids)
        level = self._level(length) if length < self.size else 0
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            self._close(window)
            return
        self.open[level + length].append(window)
        self.counts[level + length] += 1
        if self.counts.sum() > MOST_OPEN:
            self.fill_up()

    def fill_up(self) -> None:
        """Close all open windows: refill them end to end, cutting documents where one ends."""
        left = [p for windows in self.open for window in windows for p in window][::-1]
        total = sum(len(p.ids) for p in left)
        rest = total % self.size
        sizes = [self.size] * (total // self.size) + [
            1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        for size in sizes:
            window = []
            while size:
                p = left.pop()
                window.append(p._replace(ids=p.ids[:size]))
                if len(p.ids) > size:
                    left.append(p._replace(start=p.start + size, ids=p.ids[size:]))
                size -= len(window[-1].ids)
            self._close(window)
        self.open = [[] for _ in self.open]
        self.counts[:] = 0

    def take(self) -> pa.RecordBatch:
        """The rows of windows closed since the last call."""
        columns = zip(*self.rows) if self.rows else [[]] * len(COLUMNS)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], COLUMNS)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, window: int = WINDOW,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole documents and pack them: one row for each piece of a document.

    Each task packs the documents it reads into windows of its own, so nothing
    is shuffled and a repeated task replaces all of its windows. Every window
    holds ``window`` tokens or a power of two. A null text counts as empty and
    still yields its end id. Repeated rows are packed as often as they occur;
    an empty table gives no pieces. A null ``doc_id`` stays null in its pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(tokenizer)
        end = np.array([end_id], "<u4")
        windows = Windows(window, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                for key, ids in zip(part["doc_id"].to_pylist(), coder.encode(part["text"])):
                    ids = np.concatenate([ids.astype("<u4"), end])
                    for at in range(0, len(ids), window):
                        # A copy, so that an open window does not keep all of a long document.
                        windows.place(Piece(key, at, ids[at:at + window].copy(), len(ids)))
                yield windows.take()
        windows.fill_up()
        yield windows.take()

    return docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")) \
        .mapInArrow(pack, ", ".join(f"{c} long" for c in COLUMNS))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its window of at most 1024 tokens."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
