"""Token ids of whole texts, with every distinct word encoded once."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewater.llm.common import per_worker, return_freed_memory, spread_ranges

# Words that a Python worker remembers, as bytes of text and ids together.
REMEMBERED_BYTES = 32 << 20
# Text to encode in one call: memory grows with it, and so does what a call saves on repeated words.
SLICE_BYTES = 4 << 20
_LONGEST_REMEMBERED = 40
_WHITE = r"\s\x0b\x1c-\x1f\x{85}\p{Z}"
# White space followed by a space: such a space does not start a word of its own.
_SPACE_AFTER_SPACE = f"[{_WHITE}] "
# Pieces between spaces that are one word as they stand, and those without other white space.
_ONE_WORD = rf"^ ?(?:\p{{L}}+|\p{{N}}+|[^{_WHITE}\p{{L}}\p{{N}}]+)$"
_NO_WHITE = f"^ ?[^{_WHITE}]+$"
# How byte-level tokenizers cut a text into words before merging.
_BYTE_LEVEL_WORD = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                    r"|\s+(?!\S)|\s+")
# Where the ids of texts stand: all ids, then the start and number of each text's own.
Coded = tuple[np.ndarray, np.ndarray, np.ndarray]


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


class WordCoder:
    """Encodes texts with a byte-level BPE tokenizer file of the tokenizers library.

    A byte-level tokenizer cuts a text into words and never merges across
    them, so each distinct word is encoded once and its ids are put wherever
    the word stands. The result equals encoding the whole text, and takes a
    fraction of the time. Texts that hold an added token of the tokenizer, such as
    an end mark, are encoded whole, and so is every text by tokenizers of
    another kind.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        cut = self.tokenizer.pre_tokenizer
        self.by_word = self.tokenizer.normalizer is None and type(cut).__name__ == "ByteLevel" \
            and cut.use_regex and not cut.add_prefix_space
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.added = "|".join(re.escape(token.content) for token in
                              self.tokenizer.get_added_tokens_decoder().values())
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.cut = regex.compile(_BYTE_LEVEL_WORD).findall
        none = np.zeros(0, np.int64)
        self.known = pa.array([], pa.large_string())
        self.known_ids: Coded = np.zeros(0, self.dtype), none, none

    def _cut(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all pieces, and how many each piece has."""
        one = _matches(pieces, _ONE_WORD)
        safe = ~one & _matches(pieces, _NO_WHITE)
        counts = np.ones(len(pieces), np.int64)
        # One call cuts all pieces without white space, as lines of one text.
        lines = self.cut("\n".join(pieces.filter(pa.array(safe)).to_pylist()))
        found = pa.array(lines, pa.large_string())
        breaks = np.flatnonzero(pc.equal(found, "\n").to_numpy(zero_copy_only=False))
        if safe.any():
            counts[safe] = np.diff([-1, *breaks, len(lines)]) - 1
        rest = np.flatnonzero(~one & ~safe)
        others = [self.cut(x) for x in pieces.take(pa.array(rest)).to_pylist()]
        counts[rest] = [len(x) for x in others]
        words = pa.concat_arrays([
            pieces.filter(pa.array(one)), found.filter(pc.not_equal(found, "\n")),
            pa.array([w for x in others for w in x], pa.large_string())])
        # The three kinds stand one after another; put their words in order of the pieces.
        order = np.concatenate([np.flatnonzero(one), np.flatnonzero(safe), rest])
        at = np.empty(len(pieces), np.int64)
        at[order] = _starts(counts[order])
        return words.take(pa.array(spread_ranges(at, counts))), counts

    def _encode_new(self, pieces: pa.Array) -> Coded:
        """Ids of pieces through those of their distinct words."""
        words, counts = self._cut(pieces)
        coded = words.dictionary_encode()
        found = self.words.encode(coded.dictionary.to_pylist(), is_pretokenized=True,
                                  add_special_tokens=False)
        ids = np.array(found.ids, self.dtype)
        lengths = np.bincount(np.array(found.word_ids, np.int64), minlength=len(coded.dictionary))
        at = coded.indices.to_numpy().astype(np.int64)
        flat = ids[spread_ranges(_starts(lengths)[at], lengths[at])]
        ends = np.concatenate([[0], np.cumsum(lengths[at])])[np.cumsum([0, *counts])]
        return flat, ends[:-1], np.diff(ends)

    def _encode(self, pieces: pa.Array) -> Coded:
        """Ids of pieces, remembered from earlier calls or new."""
        known, starts, lengths = self.known_ids
        # Looked up from the remembered side, so that the hash table holds only these pieces.
        place = pc.index_in(self.known, pieces)
        at = np.full(len(pieces), -1, np.int64)
        at[place.drop_null().to_numpy()] = np.flatnonzero(
            place.is_valid().to_numpy(zero_copy_only=False))
        missing = at < 0
        new = pieces.filter(pa.array(missing))
        if not len(new):
            return known, starts[at], lengths[at]
        fresh, begin, count = self._encode_new(new)
        at[missing] = len(starts) + np.arange(len(new))
        starts, lengths = np.append(starts, begin + len(known)), np.append(lengths, count)
        pool = np.append(known, fresh)
        if self.known.nbytes + 16 * len(self.known) + known.nbytes < REMEMBERED_BYTES:
            short = np.flatnonzero(pc.binary_length(new).to_numpy() <= _LONGEST_REMEMBERED)
            kept = fresh[spread_ranges(begin[short], count[short])]
            self.known = pa.concat_arrays([self.known, new.take(pa.array(short))])
            before = len(self.known_ids[1])
            self.known_ids = (np.append(known, kept),
                              np.append(starts[:before], len(known) + _starts(count[short])),
                              np.append(lengths[:before], count[short]))
        return pool, starts[at], lengths[at]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        out = self._encode_texts(texts)
        return_freed_memory()
        return out

    def _encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        out: list[np.ndarray] = [np.zeros(0, self.dtype)] * len(texts)
        whole = np.full(len(texts), not self.by_word)
        if self.by_word and self.added:
            whole = _matches(texts, self.added)
        at = np.flatnonzero(whole)
        for i, x in zip(at, self.tokenizer.encode_batch_fast(texts.take(pa.array(at)).to_pylist(),
                                                             add_special_tokens=False)):
            out[i] = np.array(x.ids, self.dtype)
        odd = ~whole & _matches(texts, _SPACE_AFTER_SPACE)
        at = np.flatnonzero(odd)
        if len(at):
            ids, starts, lengths = self._encode_new(texts.take(pa.array(at)))
            for i, a, n in zip(at, starts, lengths):
                out[i] = ids[a:a + n]
        plain = np.flatnonzero(~whole & ~odd)
        if len(plain):
            parts = pc.split_pattern(texts.take(pa.array(plain)), " ")
            bounds, parts = parts.offsets.to_numpy(), parts.flatten()
            coded = parts.dictionary_encode()
            at = coded.indices.to_numpy().astype(np.int64)
            # The first word of a text has no space before it.
            none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
            spaced = pc.binary_join_element_wise(none, coded.dictionary, space)
            firsts = parts.take(pa.array(bounds[:-1])).dictionary_encode()
            at[bounds[:-1]] = len(spaced) + firsts.indices.to_numpy()
            ids, starts, lengths = self._encode(pa.concat_arrays([spaced, firsts.dictionary]))
            flat = ids[spread_ranges(starts[at], lengths[at])]
            ends = np.concatenate([[0], np.cumsum(lengths[at])])[bounds]
            for i, a, b in zip(plain, ends[:-1], ends[1:]):
                out[i] = flat[a:b]
        return out


def word_coder(path: str) -> WordCoder:
    """One coder per Python worker, kept between tasks."""
    return per_worker(("word_coder", path), lambda: WordCoder(path))
