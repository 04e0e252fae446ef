"""Words, phrase fingerprints and phrase automata over Arrow text columns.

Fingerprints are computed for millions of words at a time with numpy,
straight from the UTF-8 bytes of an Arrow column.  Equal words and phrases
always get equal fingerprints; different ones differ but for a chance of
about one in 2**60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes that separate words: ASCII white space, or all ASCII but letters and digits.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
# For bytes.translate: lower case, with a space for every separator.
ALPHANUMERIC_BYTES = bytes(np.where(NOT_ALPHANUMERIC, 0x20, LOWER).astype(np.uint8))
LOWER_BYTES = bytes(LOWER)

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**64 - 1, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole word (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of the sequence ``a`` followed by ``b``."""
    x = a * np.uint64(0xFF51AFD7ED558CCD)
    x += b
    return mix(x)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words(NamedTuple):
    """The words of a run of rows.

    ``start`` and ``end`` are byte positions, ``first`` the number of each
    row's first word (one more entry than rows), ``code`` the fingerprints.
    """

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    code: np.ndarray


def chunks(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of whole rows.

    A run holds ``max_bytes`` at most, or one longer row.  Null counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, lower: bool) -> Words:
    """Words of the rows in ``data``: runs of bytes that aren't separators."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[LOWER[data] if lower else data] * _powers(_BASE, len(data)), out=sums[1:])
    code = mix((sums[end] - sums[start]) * _powers(pow(_BASE, -1, 2**64), len(data))[start])
    return Words(start, end, np.searchsorted(start, offsets), code)


def phrase_codes(code: np.ndarray, k: int) -> np.ndarray:
    """Fingerprints of all runs of ``k`` words, by their first word."""
    n = len(code) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    level, size, out, done = code, 1, None, 0
    while True:
        if k & size:
            part = level[done : done + n]
            out = part if out is None else join(out, part)
            done += size
        if done == k:
            return out
        level = join(level[:-size], level[size:])
        size *= 2


def starts_phrase(first: np.ndarray, k: int) -> np.ndarray:
    """For each word, whether a phrase of ``k`` words starts there in its row."""
    n = int(first[-1])
    end = np.repeat(first[1:], np.diff(first))
    return (np.arange(n) + k <= end)[: max(0, n - k + 1)]


class PhraseAutomata:
    """Aho-Corasick automata over phrases of whole words.

    Each distinct word of the phrases becomes one character, and all others
    share one more, so that an automaton steps once per word.  A further
    automaton is begun when the characters run out.
    """

    OTHER = "\0"
    MAX_WORDS = 1_000_000

    def __init__(self, phrases: Iterable[tuple[tuple, object]]):
        """``phrases`` yields (words, value); equal phrases must come once."""
        self.parts: list[tuple[dict, ahocorasick.Automaton]] = []
        letters: dict = {}
        automaton = None
        for words, value in phrases:
            if automaton is None or len(letters) + len(words) > self.MAX_WORDS:
                letters, automaton = {}, ahocorasick.Automaton()
                self.parts.append((letters, automaton))
            for word in words:
                if word not in letters:
                    n = len(letters) + 1
                    letters[word] = chr(n if n < 0xD800 else n + 0x800)
            automaton.add_word("".join([letters[word] for word in words]), (len(words), value))
        for _, automaton in self.parts:
            automaton.make_automaton()

    def find(self, words: list) -> Iterator[tuple[int, int, object]]:
        """Yield (start, end, value) of every phrase within ``words``."""
        for letters, automaton in self.parts:
            get, other = letters.get, self.OTHER
            for last, (size, value) in automaton.iter("".join([get(word, other) for word in words])):
                yield last + 1 - size, last + 1, value


def covered(n: int, spans: Iterable[tuple[int, int]]) -> np.ndarray:
    """Which of ``n`` words lie within any of the spans."""
    spans = np.array(list(spans), np.int64).reshape(-1, 2)
    depth = np.bincount(spans[:, 0], minlength=n + 1) - np.bincount(spans[:, 1], minlength=n + 1)
    return np.cumsum(depth)[:n] > 0


def stretch(text_col: str, most: int) -> Column:
    """A text or, of a longer one, ``most`` characters from a place that its hash chooses."""
    spare = F.greatest(F.length(text_col) - most, F.lit(0))
    return F.substring(text_col, F.pmod(F.xxhash64(text_col), spare + 1).cast("int") + 1, most)


def binary(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()
