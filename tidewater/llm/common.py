"""Helpers shared by the document operators."""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, newline, \v, \f and \r.
WORD = r"[^\x20\x09-\x0D]+"


def count_parts(df: DataFrame, text: str, part_bytes: int = 16 << 20) -> int:
    """How many parts of about ``part_bytes`` of text to cut ``df`` into.

    Never fewer than the session's shuffle partitions, so that a small table
    still uses every core, and growing with the data beyond that, so that a
    part fits in a task's memory at any size.
    """
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, -(-total // part_bytes))


def slices(batch: pa.RecordBatch, text: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch into runs of rows holding at most ``max_bytes`` of text.

    A single longer text stays whole and makes a run of its own.
    """
    if not batch.num_rows:
        return
    lengths = pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy()
    start, size = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if size and size + n > max_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    yield batch.slice(start)


def spread_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + lengths[i]`` of every i, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def return_freed_memory() -> None:
    """Give memory that Arrow and the C library hold on to after use back to the system.

    A Python worker lives on between tasks, and an executor's workers share its memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def per_worker(key: object, make: Callable[[], object]) -> object:
    """Make something once per Python worker and keep it between tasks.

    Functions reach the workers by value, so a module's own variables start
    afresh in every task; a module object of the worker's does not. Making
    something new lets go of what only earlier stages used.
    """
    name = "_kept_between_tasks"
    kept = vars(sys.modules.setdefault(name, types.ModuleType(name))).setdefault("kept", {})
    task = TaskContext.get()
    stage = task.stageId() if task else 0
    if key not in kept:
        for old in [k for k, (_, used) in kept.items() if used != stage]:
            del kept[old]
        return_freed_memory()
        kept[key] = make(), stage
    value, _ = kept[key]
    kept[key] = value, stage
    return value
