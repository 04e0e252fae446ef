"""Find licence notices in texts with a suffix automaton of known notices."""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.license_texts import NOTICES, PHRASES
from tarmac.llm.words import ALPHANUMERIC_BYTES

# Words that a match must have to count, that may lie between two matches of
# one notice, and the share of a notice that has to be found.
MIN_MATCH = 4
MAX_GAP = 8
MIN_COVERED = 0.8

SCHEMA = (
    "doc_id long, n_words long, phrase_starts array<long>, phrase_labels array<string>, "
    "notices array<struct<label:string,start_word:long,end_word:long,covered:double>>"
)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(ALPHANUMERIC_BYTES).split()


class Match(NamedTuple):
    """``size`` words from ``start`` on that a notice has up to word ``end_there``."""

    notice: int
    start: int
    size: int
    end_there: int


class Chain(NamedTuple):
    """Words from ``start`` to ``end`` that hold ``words`` of a notice's, up to its
    word ``end_there``."""

    words: int
    start: int
    end: int
    end_there: int


class SuffixAutomaton:
    """All word sequences inside a list of texts, as one automaton.

    A state stands for sequences that end at the same places; ``places`` has,
    for each state with sequences of ``MIN_MATCH`` words or more, the texts that
    hold them and where they end.
    """

    def __init__(self, texts: list[str]):
        self.next: list[dict] = [{}]
        self.parent, self.size, self.places = [-1], [0], [set()]
        for number, text in enumerate(texts):
            state = 0
            for position, word in enumerate(text):
                state = self._extend(state, word)
                at = state
                while self.size[at] >= MIN_MATCH:
                    self.places[at].add((number, position + 1))
                    at = self.parent[at]

    def _new(self, size: int, parent: int, follow: dict, places: set) -> int:
        self.next.append(follow)
        self.parent.append(parent)
        self.size.append(size)
        self.places.append(places)
        return len(self.next) - 1

    def _extend(self, last: int, word: str) -> int:
        """State of the text so far with ``word`` added."""
        if word in self.next[last]:
            return self._exactly(last, word)
        new = self._new(self.size[last] + 1, 0, {}, set())
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.parent[last]
        if last >= 0:
            self.parent[new] = self._exactly(last, word)
        return new

    def _exactly(self, state: int, word: str) -> int:
        """The state after ``word`` that holds nothing longer; split off if need be."""
        to = self.next[state][word]
        if self.size[to] == self.size[state] + 1:
            return to
        part = self._new(self.size[state] + 1, self.parent[to], dict(self.next[to]), set(self.places[to]))
        self.parent[to] = part
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = part
            state = self.parent[state]
        return part

    def matches(self, text: str, offset: int = 0):
        """Stream ``text`` and yield the longest matches that can't be extended."""
        state = size = 0
        for position, word in enumerate(text):
            if word not in self.next[state]:
                if size >= MIN_MATCH:
                    yield from self._found(state, size, offset + position)
                while state > 0 and word not in self.next[state]:
                    state = self.parent[state]
                    size = self.size[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
            else:
                size = 0
        if size >= MIN_MATCH:
            yield from self._found(state, size, offset + len(text))

    def _found(self, state: int, size: int, end: int):
        for notice, end_there in self.places[state]:
            yield Match(notice, end - size, size, end_there)


def chain(matches: list[Match], sizes: list[int]) -> list[tuple[int, int, int, float]]:
    """Join matches that follow each other in one notice as in the text.

    Every match extends the best of the chains before it that end at most
    ``MAX_GAP`` words earlier, or begins one, so a chance match can't keep a
    notice from being found.  Returns (notice, start, end, covered share) of
    the chains that cover enough, best first and without overlaps, neither of
    one notice nor inside what covers more words of another.
    """
    open_chains: dict[int, list[Chain]] = {}
    done: list[tuple[int, Chain]] = []
    for notice, start, size, end_there in sorted(set(matches), key=lambda m: (m.start, m.end_there)):
        near = [own for own in open_chains.get(notice, []) if start - own.end <= MAX_GAP]
        best = Chain(size, start, start + size, end_there)
        for own in near:
            if own.end < start + size and own.end_there < end_there:
                new = size - max(0, own.end - start, own.end_there - (end_there - size))
                if new > 0 and own.words + new > best.words:
                    best = Chain(own.words + new, own.start, start + size, end_there)
        # Of chains that stand at one place of the notice only the best can matter.
        open_chains[notice] = [own for own in near if own.end_there != end_there or own.words > best.words] + [best]
        if best.words >= MIN_COVERED * sizes[notice]:
            done.append((notice, best))
    found: list[tuple[int, int, int, float]] = []
    for notice, own in sorted(done, key=lambda item: (-item[1].words, item[1].start, item[0])):
        if all(own.end <= start or own.start >= end for _, start, end, _ in found):
            found.append((notice, own.start, own.end, min(1.0, own.words / sizes[notice])))
    return sorted(found, key=lambda item: item[1])


def license_notices(docs: DataFrame, phrases: dict[str, str] | None = None, notices: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Words are runs of letters and digits, A-Z in lower case.  Each text is
    streamed through a suffix automaton of all notices, which gives at every
    word the longest match with any of them; long matches of one notice are
    chained, across small changes, into one span.  A notice is reported when
    ``MIN_COVERED`` of its words are found.

    Returns, per input row, the word count, the first words and labels of all
    phrase places in order, and the notices with their word ranges and covered
    shares.  Null and empty texts have neither.  Repeated rows are each
    reported; other columns are ignored.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices

    def scan(batches):
        letters: dict[bytes, str] = {}
        for text in [*phrases, *(notice for _, notice in notices)]:
            for word in _words(text):
                letters.setdefault(word, chr(len(letters) + 1))

        def spell(words):
            return "".join([letters.get(word, "\0") for word in words])

        spelled = [spell(_words(notice)) for _, notice in notices]
        automaton, sizes = SuffixAutomaton(spelled), list(map(len, spelled))
        known = re.compile("[^\0]{%d,}" % MIN_MATCH, re.DOTALL)
        # Looking ahead finds places that overlap, too.
        places = [(re.compile(f"(?={re.escape(spell(_words(phrase)))})"), label) for phrase, label in phrases.items()]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = spell(_words(text.as_py()))
                named = sorted((found.start(), label) for phrase, label in places for found in phrase.finditer(text))
                matches = [match for run in known.finditer(text) for match in automaton.matches(run[0], run.start())]
                spans = [
                    {"label": notices[notice][0], "start_word": start, "end_word": end, "covered": share}
                    for notice, start, end, share in (chain(matches, sizes) if matches else [])
                ]
                rows.append({"doc_id": doc_id, "n_words": len(text), "phrase_starts": [p for p, _ in named], "phrase_labels": [x for _, x in named], "notices": spans})
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(scan, SCHEMA)


_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("phrase_starts", pa.list_(pa.int64())), ("phrase_labels", pa.list_(pa.string())),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("start_word", pa.int64()), ("end_word", pa.int64()), ("covered", pa.float64())]))),
])


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document, by phrase and by notice.

    The score is the largest covered share of a notice, and 1 for a phrase.
    """
    found = license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    n_base = F.size("phrase_starts").cast("long")
    every = F.array_sort(F.array_distinct(F.concat("phrase_labels", F.col("notices.label"))))
    return found.select(
        "doc_id", "n_words", n_base.alias("n_base"), F.array_min("phrase_starts").alias("first_word"), F.array_max("phrase_starts").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrase_labels")), ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0))).alias("score"),
    )
