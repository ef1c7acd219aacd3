"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text accepts exactly the strings that occur in
that text. A document is cut into the longest phrases that a language's
automaton accepts, one after another. The more a document resembles a
language, the longer its phrases are, so the language that needs the fewest
phrases, normalised by the amount of its labelled text, wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import per_worker, slices
from tidewater.sources.tables import table_path

# Labelled characters per language, and the most that one document gives.
LEARNED_CHARACTERS = 24_000
CHARACTERS_PER_DOCUMENT = 600
UNKNOWN = "und"
# Codes: 1 no letter, then one for each of the most frequent letters, then digits, last padding.
# Every other letter is written as its code point in digits, so that its script counts as well
# and the automata stay small. Code 0 marks such letters until then.
ALPHABET = 64
DIGITS = 24
_PLACES = DIGITS ** np.arange(3, -1, -1)
_FIRST_DIGIT = ALPHABET - 1 - DIGITS
_BLOCK = 256


def automaton(codes: list[int]) -> np.ndarray:
    """Transitions of the suffix automaton of ``codes``: next state by state and code.

    State 1 is the start. 0 means that no such string occurs. Padding leaves
    every state as it is.
    """
    steps: list[dict[int, int]] = [{}, {}]
    longest, link = [0, 0], [0, 0]
    last = 1
    for code in codes:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(1)
        at = last
        while at and code not in steps[at]:
            steps[at][code] = new
            at = link[at]
        if at:
            target = steps[at][code]
            if longest[target] == longest[at] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at and steps[at].get(code) == target:
                    steps[at][code] = copy
                    at = link[at]
        last = new
    table = np.zeros((len(steps), ALPHABET), np.int32)
    for state, following in enumerate(steps):
        table[state, list(following)] = list(following.values())
    table[:, -1] = np.arange(len(steps))
    return table


class CrossParser:
    """Automata of several languages, run side by side over many texts."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        text = "".join(samples.values())
        letters = sorted({c for c in text if c.isalpha()}, key=lambda c: (-text.count(c), c))
        self.codes = np.fromiter((not chr(i).isalpha() for i in range(0x110000)), np.uint8)
        self.is_letter = self.codes == 0
        for i, letter in enumerate(letters[:_FIRST_DIGIT - 2], 2):
            self.codes[ord(letter)] = i
        tables, self.start, size = [], [], 0
        self.bits = []
        for language in self.languages:
            codes = self._code(samples[language])[0]
            table = automaton(codes.tolist())
            tables.append(np.where(table > 0, table + size, 0))
            self.start.append(size + 1)
            # A phrase of a tiny sample is mostly one letter and must not be cheaper than that.
            self.bits.append(max(np.log2(len(codes) + 2), np.log2(ALPHABET)))
            size += len(table)
        self.table = np.concatenate(tables).astype(np.int32).ravel()

    def _code(self, text: str) -> tuple[np.ndarray, bool]:
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        codes = self.codes[points]
        rare = points[codes == 0]
        if len(rare):
            codes = np.repeat(codes, np.where(codes == 0, len(_PLACES), 1))
            codes[codes == 0] = (_FIRST_DIGIT + rare[:, None] // _PLACES % DIGITS).ravel()
        return codes, bool(self.is_letter[points].any())

    def phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Phrases that each language needs for each row of codes."""
        start = np.array(self.start, np.int64)[:, None]
        state = np.repeat(start, len(blocks), axis=1)
        count = np.ones(state.shape, np.int64)
        for column in np.ascontiguousarray(blocks.T).astype(np.int64):
            following = self.table[state * ALPHABET + column]
            ended = following == 0
            count += ended
            again = self.table[start * ALPHABET + column]
            state = np.where(ended, np.where(again > 0, again, start), following)
        return count

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how clearly it wins, from 0 to 1."""
        coded = [self._code(t) for t in texts]
        blocks = [-(-len(c) // _BLOCK) for c, _ in coded]
        rows = np.full((sum(blocks), _BLOCK), ALPHABET - 1, np.uint8)
        at = 0
        for (codes, _), n in zip(coded, blocks):
            rows[at:at + n].reshape(-1)[:len(codes)] = codes
            at += n
        owner = np.repeat(np.arange(len(texts)), blocks)
        needed = np.stack([np.bincount(owner, p, len(texts)) * b
                           for p, b in zip(self.phrases(rows), self.bits)])
        order = np.argsort(needed, axis=0, kind="stable")
        best = np.take_along_axis(needed, order[:1], 0)[0]
        second = np.take_along_axis(needed, order[1:2], 0)[0] if len(needed) > 1 else 2 * best
        score = 1 - best / np.maximum(second, 1e-9)
        lettered = np.array([x for _, x in coded], bool)
        names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(order[0], lettered)]
        return names, np.where(lettered, score, 0.0)


def learn_samples(labelled: DataFrame, characters: int = LEARNED_CHARACTERS) -> dict[str, str]:
    """A bounded sample of text for each language of ``labelled`` (doc_id, text, lang).

    Documents are drawn by a hash of their id, with a chance that gives each
    language a few times the documents it needs, however many it has. At most
    ``characters`` characters of a language are kept.
    """
    needed = 4 * characters // CHARACTERS_PER_DOCUMENT
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
              .collect()}
    if not counts:
        return {}
    chance = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, needed / n))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    # From anywhere in a long text, since many begin alike.
    places = F.greatest(F.char_length("text") - CHARACTERS_PER_DOCUMENT + 1, F.lit(1))
    start = (1 + F.pmod(F.xxhash64("doc_id", F.lit(1)), places)).cast("int")
    rows = (labelled.where(draw < chance[F.col("lang")] * float(1 << 40))
            .select("lang", draw.alias("draw"),
                    F.substr("text", start, F.lit(CHARACTERS_PER_DOCUMENT)).alias("text"))
            .orderBy("lang", "draw", "text").collect())
    samples: dict[str, str] = dict.fromkeys(counts, "")
    for row in rows:
        samples[row["lang"]] = (samples[row["lang"]] + row["text"] + " ")[:characters]
    return samples


def identify_languages(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole text alone.

    Texts that are null or hold no letter are ``und`` with score 0, and so is
    every text where nothing was learned. Columns of these names are replaced.
    """
    kept = docs.drop("lang_pred", "score")

    def predict(texts: pa.Array) -> pa.Array:
        parser = per_worker(("parser", hash(frozenset(samples.items()))),
                            lambda: CrossParser(samples))
        names, scores = [], []
        for part in slices(pa.record_batch([texts], ["text"]), "text", 1 << 20):
            found, score = parser.identify([t or "" for t in part["text"].to_pylist()])
            names += found
            scores.append(score)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))],
            ["lang_pred", "score"])

    if not samples:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    # Spark repeats a deterministic function for a filter on its result; this one is dear.
    once = F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()
    found = once(F.col(text))
    return kept.withColumn("_found", found).select(
        *kept.columns, "_found.lang_pred", "_found.score")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that nothing is learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    samples = learn_samples(docs.where(~is_held_out() & F.col("lang").isNotNull()
                                       & F.col("text").isNotNull()))
    found = identify_languages(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
