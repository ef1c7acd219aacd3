"""Repairing conversations: the cheapest edits that restore a legal order of turns.

A legal conversation is empty, or a system turn if any and then pairs of a user
and an assistant turn. Faulty turns are deleted or given another role, missing
ones inserted. What the rest of a conversation costs depends on the last role
kept so far, so its costs form a vector with one entry for each such state,
computed from the last turn back to the first (Viterbi's algorithm).

Long conversations are cut into chunks, which are worked on side by side. Each
first guesses the vector at its end. Then it runs again from what the next
chunk really begins with, but only until its vectors differ from the earlier
ones by a constant, since from there on nothing else changes. This is repeated
until no chunk's beginning changes. At last the edits are traced forward, chunk
by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import WORD
from tidewater.operators.order import number_rows
from tidewater.session import materialize

# Turns in a chunk.
CHUNK = 1024
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
_NEVER = 1 << 40
# States: 0 nothing kept so far, or the role kept last: 1 system, 2 user, 3 assistant.
_KEEP = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The state after an inserted turn, or one with a new role; only one is ever legal.
_NEXT = (2, 2, 3, 2)
_ROLES = {2: "user", 3: "assistant"}
Costs = tuple[int, int, int, int]
# At the end: nothing to do after an assistant turn or without any, else turns to insert.
END: Costs = (0, 2 * INSERT, INSERT, 0)
FAULTS = ("blank", "duplicate", "truncated")
_COUNTS = ("gaps", *FAULTS, "illegal", "cost")


def before(code: str, after: Costs) -> Costs:
    """Costs before a turn from those after it.

    ``code`` is the initial of the turn's role and of its fault (``.`` if none).
    """
    role, fault = code
    if fault in "bd":
        out = [DELETE + x for x in after]
    else:
        more = TRUNCATED if fault == "t" else 0
        out = [min(DELETE + after[s], more + min(
            after[_KEEP[s][role]] if role in _KEEP[s] else _NEVER, REROLE + after[_NEXT[s]]))
            for s in range(4)]
    user, assistant = min(out[2], INSERT + out[3]), min(out[3], INSERT + out[2])
    return min(out[0], INSERT + user), min(out[1], INSERT + user), user, assistant


def _relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(x - least for x in costs)


def begin(codes: list[str], end: Costs) -> Costs:
    """Costs at the beginning of a chunk, less the smallest of them."""
    for code in reversed(codes):
        end = _relative(before(code, end))
    return end


def begin_again(codes: list[str], guessed: Costs, end: Costs, begun: Costs) -> Costs:
    """``begin`` with another end, stopping where both runs differ by a constant only."""
    for code in reversed(codes):
        if end == guessed:
            return begun
        guessed, end = _relative(before(code, guessed)), _relative(before(code, end))
    return end


def trace(codes: list[str], end: Costs, state: int, last: bool) -> tuple[list[tuple], int]:
    """The cheapest edits from ``state`` on, the least initials first among equal ones.

    Gives (edit, turn number or None, new role or None) for each edit, and the
    state at the end. Turns missing after the last one are added if ``last``.
    """
    costs = [end]
    for code in reversed(codes):
        costs.append(before(code, costs[-1]))
    costs.reverse()
    edits = []
    for i, (role, fault) in enumerate(codes):
        here, after = costs[i], costs[i + 1]
        more = TRUNCATED if fault == "t" else 0
        while True:
            following = _NEXT[state]
            if DELETE + after[state] == here[state]:
                edits.append(("D", i, None))
            elif INSERT + here[following] == here[state]:
                edits.append(("I", None, _ROLES[following]))
                state = following
                continue
            elif role in _KEEP[state] and more + after[_KEEP[state][role]] == here[state]:
                state = _KEEP[state][role]
                edits.append(("K", i, None))
            else:
                state = following
                edits.append(("R", i, _ROLES[state]))
            break
    while last and END[state]:
        state = _NEXT[state]
        edits.append(("I", None, _ROLES[state]))
    return edits, state


class _Repair:
    """What is known of one conversation after some of its chunks."""

    def __init__(self):
        self.state, self.role, self.turn, self.first = 0, "", None, None
        self.distinct = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(FAULTS, 0)
        self.audit: list[str] = []
        self.hash, self.lines = hashlib.sha256(), 0

    def add(self, chunk: dict) -> None:
        codes, rows = chunk["codes"], chunk["rows"]
        for row, (role, fault) in zip(rows, codes):
            if row["turn"] is not None:
                self.first = row["turn"] if self.first is None else self.first
                self.distinct += row["turn"] != self.turn
                self.turn = row["turn"]
            self.illegal += self.role != "" and self.role + role not in ("su", "ua", "au")
            self.role = role
        for name in FAULTS:
            self.faults[name] += sum(c[1] == name[0] for c in codes)
        edits, self.state = trace(codes, tuple(chunk["end"]), self.state, chunk["last"])
        self.audit.append("".join(e[0] for e in edits))
        for edit, i, role in edits:
            self.cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit]
            if edit == "D":
                continue
            text = "" if i is None else rows[i]["text"]
            self.cost += TRUNCATED if i is not None and codes[i][1] == "t" else 0
            line = f"{role or rows[i]['role']}:{text}".encode("utf-8", "surrogatepass")
            self.hash.update(b"\n" * (self.lines > 0) + line)
            self.lines += 1

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.distinct
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.hash.hexdigest())


def _codes(text: str) -> list[str]:
    return [text[i:i + 2] for i in range(0, len(text), 2)]


def _turn_codes(turns: DataFrame) -> DataFrame:
    """Add ``code``, the initials of each turn's role and first fault, to numbered turns."""
    key = F.sha2(F.to_json(F.struct("conv_id", "role", "text"), {"ignoreNullFields": "false"}), 256)
    keyed = turns.withColumn("key", key)
    # A turn that is repeated millions of times is one row here and needs no shuffle by itself.
    again = (keyed.groupBy("key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("key", "first"))
    # The last character of the last word.
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(~F.col("text").rlike(WORD), "b").when(F.col("place") > F.col("first"), "d")
             .when(~ending.isin(".", "!", "?"), "t").otherwise("."))
    role = F.substring("role", 1, 1)
    role = F.when(role.isin("s", "u", "a"), role).otherwise("x")
    return keyed.join(again, "key", "left").withColumn("code", F.concat(role, fault)).drop(
        "key", "first")


def _chunks(turns: DataFrame) -> DataFrame:
    """Runs of up to CHUNK turns with their codes and first guesses of costs."""
    rows = F.array_sort(F.collect_list(F.struct("place", "turn", "role", "text", "code")))
    chunks = (turns.groupBy("conv_id", F.floor(F.col("place") / CHUNK).alias("chunk"))
              .agg(rows.alias("rows"))
              .withColumn("codes", F.concat_ws("", "rows.code")))

    def guess(codes: pa.Array) -> pa.Array:
        return pa.array([begin(_codes(c), END) for c in codes.to_pylist()], pa.list_(pa.int64()))

    return chunks.withColumns({
        "end": F.array(*(F.lit(x).cast("long") for x in END)),
        "begin": F.arrow_udf(guess, "array<long>")("codes")})


def _settled(chunks: DataFrame) -> DataFrame:
    """Run chunks again until each ends with the costs that the next one begins with."""

    def rerun(codes: pa.Array, guessed: pa.Array, end: pa.Array, begun: pa.Array) -> pa.Array:
        return pa.array([begin_again(_codes(c), *map(tuple, costs)) for c, *costs in zip(
            *(x.to_pylist() for x in (codes, guessed, end, begun)))], pa.list_(pa.int64()))

    following = Window.partitionBy("conv_id").orderBy("chunk")
    costs = chunks.select("conv_id", "chunk", "codes", "end", "begin")
    while True:
        costs = costs.withColumn("next", F.lead("begin").over(following))
        real = F.coalesce("next", "end")
        if costs.where(real != F.col("end")).isEmpty():
            break
        costs = materialize(costs.select("conv_id", "chunk", "codes", real.alias("end"), F.arrow_udf(
            rerun, "array<long>")("codes", "end", real, "begin").alias("begin")))
    settled = costs.select(F.col("conv_id").alias("_conv"), F.col("chunk").alias("_chunk"), "end",
                           F.col("next").isNull().alias("last"))
    return chunks.drop("end", "begin").join(
        settled, (F.col("chunk") == F.col("_chunk")) & F.col("conv_id").eqNullSafe(F.col("_conv")))


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest repair of each conversation, with counts of its faults.

    Turns are taken in order of ``turn``, nulls first, then of role and text. A
    null role or text counts as one space. Returns conv_id; gaps (numbers
    missing between the first and last turn); the number of blank, duplicate
    and truncated turns, each counted by its first fault; illegal (neighbouring
    roles out of order); cost; audit, the initials of the edits (Delete, Insert,
    Keep, Rerole); and repaired_sha256 of the repaired ``role:text`` lines.
    Turns without a conversation form one of their own. An empty table gives no
    rows.
    """
    kind = turns.schema[conv_id].dataType.simpleString()
    plain = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                         *(F.coalesce(F.col(c), F.lit(" ")).alias(name)
                           for c, name in ((role, "role"), (text, "text"))))
    numbered = number_rows(plain, [F.col("conv_id"), F.col("turn").asc_nulls_first(),
                                   F.col("role"), F.col("text")], "place")
    chunks = _settled(materialize(_chunks(_turn_codes(numbered))))
    names = ["conv_id", *_COUNTS, "audit", "repaired_sha256"]
    types = [pa.int64()] * len(_COUNTS) + [pa.string()] * 2

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found, keys, done = None, None, None, []

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in done], keys),
                 *(pa.array(c, t) for c, t in zip(zip(*(r for _, r in done)), types))], names)

        for batch in batches:
            keys = batch.schema.field("conv_id").type
            for i in range(batch.num_rows):
                chunk = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                chunk["codes"] = _codes(chunk["codes"])
                if found is None or chunk["conv_id"] != current:
                    if found is not None:
                        done.append((current, found.result()))
                    current, found = chunk["conv_id"], _Repair()
                found.add(chunk)
            if done:
                yield result()
                done = []
        if found is not None:
            done.append((current, found.result()))
            yield result()

    # A digest needs a conversation's text in order; it streams through, one chunk at a time.
    schema = ", ".join([f"conv_id {kind}", *(f"{c} long" for c in _COUNTS), "audit string",
                        "repaired_sha256 string"])
    return (chunks.select("conv_id", "chunk", "codes", "end", "last", "rows")
            .repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
            .mapInArrow(repair, schema))
