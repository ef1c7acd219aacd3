"""Removing passages that an earlier document already holds.

Every byte covered by a string of ``LENGTH`` bytes that also occurs in a
document with a smaller id is removed. No task sees all suffixes. Instead:

1. In any string of LENGTH bytes, the 16-byte words with the smallest hash are
   its anchors. Equal strings have equal anchors at equal places, so it is
   enough to compare the surroundings of anchors.
2. Anchors that occur in one document only are set aside.
3. The suffixes that start at the remaining anchors are sorted, bucket by
   bucket, into an array with the common prefix of each neighbouring pair. A
   scan with a stack gives its tree of common-prefix intervals: groups of all
   occurrences of a string that can't be extended to the right.
4. Within each interval, the different texts to the left tell how far its
   members agree on that side, and so which of them repeat an earlier document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.common import count_parts, return_freed_memory
from tidewater.llm.hashing import mix, powers
from tidewater.sources.tables import table_path

LENGTH = 50
WORD = 16
LEFT = LENGTH - WORD
# Bytes of text, and records, handled at once inside a task.
_CHUNK = 1 << 18
_ROWS = 1 << 14
PART_BYTES = 8 << 20

_RECORD = np.dtype([("doc", "<i8"), ("left", "u1"), ("right", "u1"),
                    ("text", "u1", (LEFT + LENGTH,))])
_REPLY = np.dtype([("context", "<u8"), ("left", "u1"), ("right", "u1")])


def _context(sums: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of the bytes around an anchor from their polynomial sum and their number."""
    return mix(sums + mix((left.astype(np.int64) * 64 + right).astype(np.uint64)))


def _record_contexts(rows: np.ndarray) -> np.ndarray:
    """The ``context`` hash of records, from their text."""
    up, down, numbers = powers(LEFT + LENGTH)
    out = np.empty(len(rows), np.uint64)
    columns = np.arange(-LEFT, LENGTH)
    for at in range(0, len(rows), _ROWS):
        some = rows[at:at + _ROWS]
        inside = (columns >= -some["left"].astype(int)[:, None]) & (columns
                                                                    < some["right"][:, None])
        sums = (np.where(inside, numbers[some["text"]], 0) * up[:LEFT + LENGTH]).sum(axis=1)
        out[at:at + _ROWS] = _context(sums * down[LEFT - some["left"]], some["left"],
                                      some["right"])
    return out


def _slide(x: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` over every run of ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        x, span = pick(x[:-span], x[span:]), 2 * span
    return pick(x[:span - width], x[width - span:]) if span < width else x


def find_anchors(text: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of documents that lie one after another in ``text``.

    Gives, for each anchor, its place, its document's number, the hash of its
    word (``key``), how many bytes of its document lie around it (at most LEFT
    before and LENGTH from it on), and the hash of those bytes (``context``).
    """
    found: dict[str, list] = {k: [] for k in ("at", "row", "key", "left", "right", "context")}
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _CHUNK, "right")) - 1)
        begin, end = int(bounds[first]), int(bounds[last])
        if end - begin >= LENGTH:
            up, down, numbers = powers(end - begin + 1)
            sums = np.zeros(end - begin + 1, np.uint64)
            np.cumsum(numbers[text[begin:end]] * up[:end - begin], out=sums[1:])
            words = mix((sums[WORD:] - sums[:-WORD]) * down[:end - begin - WORD + 1])
            order = (words >> np.uint64(32)).astype(np.uint32)
            least = _slide(order, LEFT + 1, np.minimum)
            edge = np.zeros(LEFT, np.uint32)
            at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), LEFT + 1, np.maximum)
                                == order)
            row = np.searchsorted(bounds, begin + at, "right") - 1
            left = np.minimum(begin + at - bounds[row], LEFT)
            right = np.minimum(bounds[row + 1] - begin - at, LENGTH)
            whole = (right >= WORD) & (left + right >= LENGTH)
            at, row, left, right = at[whole], row[whole], left[whole], right[whole]
            around = (sums[at + right] - sums[at - left]) * down[at - left]
            for name, part in (("at", begin + at), ("row", row), ("key", words[at]),
                               ("left", left), ("right", right),
                               ("context", _context(around, left, right))):
                found[name].append(part)
        first = last
    return {k: np.concatenate(v) if v else np.zeros(0, np.uint64 if k in ("key", "context")
                                                    else np.int64) for k, v in found.items()}


def _documents(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids (in order), the bytes of all texts, and where each text begins."""
    return_freed_memory()
    table = table.sort_by("doc_id").combine_chunks()
    texts = [x.as_py() or b"" for x in table["text"]]
    bounds = np.cumsum([0, *map(len, texts)])
    return table["doc_id"].to_numpy(), np.frombuffer(b"".join(texts), np.uint8), bounds


def _by_bucket(part: int, keys: np.ndarray, rows: np.ndarray, buckets: int) -> pa.Table:
    """One message of rows for each bucket of keys.

    Anchors have small hashes, so only a key's lower half is spread evenly;
    its last bit may be a mark.
    """
    return_freed_memory()
    bucket = ((keys & np.uint64(0xFFFFFFFE)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    parts = np.split(rows[order], cuts) if len(rows) else []
    names = bucket[np.concatenate([[0], cuts])] if len(rows) else []
    return pa.table({"part": pa.array([part] * len(parts), pa.int32()),
                     "bucket": pa.array(np.asarray(names, np.int64), pa.int32()),
                     "payload": pa.array([_packed(x) if x.dtype == _RECORD else x.tobytes()
                                          for x in parts], pa.binary()),
                     "size": pa.array([x.nbytes for x in parts], pa.int64())})


def _packed(rows: np.ndarray) -> bytes:
    """Records column by column, which compresses better than row by row."""
    columns = b"".join(rows[name].tobytes() for name in _RECORD.names)
    return pa.compress(columns, "zstd", asbytes=True)


def _unpacked(payload: bytes, size: int) -> np.ndarray:
    data = np.frombuffer(pa.decompress(payload, size, "zstd", asbytes=True), np.uint8)
    rows, at = np.empty(size // _RECORD.itemsize, _RECORD), 0
    for name in _RECORD.names:
        column = np.ascontiguousarray(rows[name])
        rows[name] = data[at:at + column.nbytes].view(column.dtype.base).reshape(column.shape)
        at += column.nbytes
    return rows


def _replies(parts: list[int], sources: np.ndarray, rows: np.ndarray) -> pa.Table:
    """One message of rows for each part that has any."""
    order = np.argsort(sources, kind="stable")
    cuts = np.searchsorted(sources[order], np.arange(len(parts) + 1))
    found = [(p, rows[order[a:b]].tobytes())
             for p, a, b in zip(parts, cuts[:-1], cuts[1:]) if b > a]
    return pa.table({"part": pa.array([x[0] for x in found], pa.int32()),
                     "payload": pa.array([x[1] for x in found], pa.binary())})


def _joined(column: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), dtype)


def _firsts(values: np.ndarray) -> np.ndarray:
    """Marks the first of each run of equal sorted values."""
    return np.concatenate([np.full(min(1, len(values)), True), values[1:] != values[:-1]])


def _united(starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Starts and ends of the runs that overlapping or touching ranges form together."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(starts[1:] > reach[:-1]) + 1
    return (starts[[0, *new]].tolist(), reach[[*(new - 1), -1]].tolist()) if len(order) else ([], [])


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns of each row of ``a`` equal those of ``b``."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def intervals(common: list[int], least: int) -> list[tuple[int, int, int]]:
    """The common-prefix intervals of a suffix array: (length, first, last).

    ``common[i]`` is the prefix that suffixes i - 1 and i share. Intervals with
    a common prefix under ``least`` are left out.
    """
    found, stack = [], []
    for i, shared in enumerate([*common[1:], 0], 1):
        first = i - 1
        while stack and stack[-1][0] > shared:
            length, first = stack.pop()
            found.append((length, first, i - 1))
        if shared >= least and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))
    return found


def left_agreement(before: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each occurrence, the longest text before it that an earlier document shares.

    ``before`` holds the bytes before each occurrence, the nearest first. In
    sorted order, the nearest row of an earlier document on either side agrees
    the longest; a stack finds it for all rows in one pass a side. It is -1
    where no document is earlier.
    """
    order = np.lexsort(before.T[::-1])
    rows, sizes, docs = before[order], sizes[order], docs[order]
    steps = _agreement(rows[1:], rows[:-1]).tolist()
    best = np.full(len(order), -1)
    for turn in (1, -1):
        stack: list[tuple[int, int, int]] = []
        path = range(len(order))[::turn]
        for n, i in enumerate(path):
            reach = LEFT if n == 0 else steps[i - 1] if turn == 1 else steps[i]
            while stack and stack[-1][0] >= docs[i]:
                reach = min(reach, stack.pop()[1])
            if stack:
                best[i] = max(best[i], min(reach, sizes[i], stack[-1][2]))
            stack.append((docs[i], reach, sizes[i]))
    out = np.empty_like(best)
    out[order] = best
    return out


def covered_contexts(found: np.ndarray,
                     contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far before and after its anchor each record repeats an earlier document."""
    left, right = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
    order = np.lexsort((found["doc"], contexts))
    first = _firsts(contexts[order])
    again = order[~first]
    earliest = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))][~first]
    again = again[found["doc"][again] > found["doc"][earliest]]
    left[again], right[again] = found["left"][again], found["right"][again]

    # The suffix array: one suffix per distinct context, by the bytes from the anchor on.
    own = order[first]
    after = found["text"][own][:, LEFT:]
    words = np.ascontiguousarray(np.pad(after, ((0, 0), (0, -LENGTH % 8)))).view(">u8")
    suffixes = np.lexsort(words.T[::-1])
    own, after = own[suffixes], after[suffixes]
    before = found["text"][own][:, LEFT - 1::-1]
    sizes = found["right"][own].astype(np.int64)
    common = np.zeros(len(own), np.int64)
    common[1:] = np.minimum(_agreement(after[1:], after[:-1]), np.minimum(sizes[1:], sizes[:-1]))
    same = np.flatnonzero(common >= WORD)
    beside = np.zeros(len(own), np.int64)
    room = found["left"][own].astype(np.int64)
    beside[same] = np.minimum(_agreement(before[same], before[same - 1]),
                              np.minimum(room[same], room[same - 1]))
    docs = found["doc"][own]
    for length, a, b in intervals(common.tolist(), WORD):
        if b == a + 1:
            if beside[b] + length >= LENGTH and docs[a] != docs[b]:
                i = own[b if docs[b] > docs[a] else a]
                left[i], right[i] = max(left[i], beside[b]), max(right[i], length)
            continue
        members = np.arange(a, b + 1)
        shared = left_agreement(before[members], room[members], docs[members])
        hit = shared + length >= LENGTH
        i = own[members[hit]]
        left[i], right[i] = np.maximum(left[i], shared[hit]), np.maximum(right[i], length)
    return left, right


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   carried: str | None = None) -> DataFrame:
    """What is left of each document after removing repeats of earlier ones.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and
    ``kept``, the remaining bytes. A null text is empty; nothing is removed
    from texts under LENGTH bytes. Rows with equal ids never repeat each
    other; a null id comes after all others and stays null. A column named by
    ``carried`` comes back beside them, which spares joining the texts again.
    """
    other = [F.col(carried).alias("carried")] if carried else []
    parts = count_parts(docs, text, PART_BYTES)
    last = np.iinfo(np.int64).max
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(int(last)))
    dealt = docs.select(F.pmod(F.hash(key), F.lit(parts)).alias("part"), key.alias("doc_id"),
                        F.col(text).cast("binary").alias("text"), *other) \
        .repartition(parts, "part")
    message = "part int, bucket int, payload binary, size long"

    def list_keys(name: tuple, table: pa.Table) -> pa.Table:
        """Distinct anchor words; the lowest bit tells that two documents here have it."""
        ids, data, bounds = _documents(table)
        found = find_anchors(data, bounds)
        order = np.argsort(found["key"] | np.uint64(1), kind="stable")
        keys, owners = found["key"][order] | np.uint64(1), ids[found["row"][order]]
        first = np.flatnonzero(_firsts(keys))
        several = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first) \
            if len(first) else np.zeros(0, bool)
        keys = keys[first] - (~several).astype(np.uint64)
        return _by_bucket(name[0].as_py(), keys, keys, parts)

    def list_shared(table: pa.Table) -> pa.Table:
        """For each part, its keys that two documents of all parts have."""
        keys = _joined(table["payload"], "<u8")
        source = np.repeat(np.arange(len(table)), table["size"].to_numpy() // 8)
        order = np.argsort(keys | np.uint64(1), kind="stable")
        word = keys[order] | np.uint64(1)
        first = np.flatnonzero(_firsts(word))
        count = np.diff(np.append(first, len(word)))
        marks = np.add.reduceat(keys[order] & np.uint64(1), first) if len(first) else count
        shared = order[np.repeat((count > 1) | (marks > 0), count)]
        return _replies(table["part"].to_pylist(), source[shared], keys[shared] | np.uint64(1))

    def list_contexts(name: tuple, documents: pa.Table, shared: pa.Table) -> pa.Table:
        """The surroundings of shared anchors; of equal ones, the earliest document's."""
        ids, data, bounds = _documents(documents)
        found = find_anchors(data, bounds)
        known = np.sort(_joined(shared["payload"], "<u8"))
        keys = found["key"] | np.uint64(1)
        place = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
        use = np.flatnonzero(known[place] == keys) if len(known) else np.zeros(0, np.int64)
        # Anchors are listed in order of ids, so the first of equal contexts is the earliest.
        use = use[np.unique(found["context"][use], return_index=True)[1]]
        rows = np.zeros(len(use), _RECORD)
        rows["doc"], rows["left"], rows["right"] = (
            ids[found["row"][use]], found["left"][use], found["right"][use])
        columns = np.arange(-LEFT, LENGTH)
        for at in range(0, len(use), _ROWS):
            some = rows[at:at + _ROWS]
            inside = (columns >= -some["left"].astype(int)[:, None]) & (columns
                                                                        < some["right"][:, None])
            spots = np.clip(found["at"][use[at:at + _ROWS], None] + columns, 0, len(data) - 1)
            some["text"] = np.where(inside, data[spots], 0)
        return _by_bucket(name[0].as_py(), found["key"][use], rows, parts)

    def compare(table: pa.Table) -> pa.Table:
        rows = np.concatenate([_unpacked(x.as_py(), n.as_py())
                               for x, n in zip(table["payload"], table["size"])])
        contexts = _record_contexts(rows)
        source = np.repeat(np.arange(len(table)), table["size"].to_numpy() // _RECORD.itemsize)
        left, right = covered_contexts(rows, contexts)
        hit = np.flatnonzero(right)
        reply = np.zeros(len(hit), _REPLY)
        reply["context"], reply["left"], reply["right"] = contexts[hit], left[hit], right[hit]
        return _replies(table["part"].to_pylist(), source[hit], reply)

    def cut(name: tuple, documents: pa.Table, covered: pa.Table) -> pa.Table:
        ids, data, bounds = _documents(documents)
        found = find_anchors(data, bounds)
        reply = np.sort(_joined(covered["payload"], _REPLY), order="context")
        _, first, which = np.unique(found["context"], return_index=True, return_inverse=True)
        owner = ids[found["row"]]
        again = owner > owner[first[which]]
        left, right = np.where(again, found["left"], 0), np.where(again, found["right"], 0)
        if len(reply):
            place = np.minimum(np.searchsorted(reply["context"], found["context"]),
                               len(reply) - 1)
            known = (reply["context"][place] == found["context"]) & ~again
            left[known], right[known] = reply["left"][place[known]], reply["right"][place[known]]
        hit = right > 0
        gone = np.zeros(len(data), bool)
        for a, b in zip(*_united(found["at"][hit] - left[hit], found["at"][hit] + right[hit])):
            gone[a:b] = True
        out = []
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            drop = gone[a:b]
            kept = data[a:b][~drop].tobytes()
            spans = int(np.count_nonzero(drop[1:] & ~drop[:-1])) + int(b > a and drop[0])
            out.append((int(ids[i]) if ids[i] != last else None, b - a, b - a - len(kept), spans,
                        hashlib.sha256(kept).hexdigest(), kept))
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        columns = zip(*out) if out else [[]] * 6
        found = pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)
        if carried:
            found = found.append_column("carried", documents.sort_by("doc_id")["carried"])
        return found

    whole = dealt.groupBy("part")
    shared = (whole.applyInArrow(list_keys, message).groupBy("bucket")
              .applyInArrow(list_shared, "part int, payload binary"))
    covered = (whole.cogroup(shared.groupBy("part")).applyInArrow(list_contexts, message)
               .groupBy("bucket").applyInArrow(compare, "part int, payload binary"))
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, "
                                "kept_sha256 string, kept binary")
    if carried:
        schema = schema.add("carried", docs.schema[carried].dataType)
    return whole.cogroup(covered.groupBy("part")).applyInArrow(cut, schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much repeats an earlier one, and a digest of what is left."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return remove_repeats(docs).drop("kept")
