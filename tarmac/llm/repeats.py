"""Remove passages that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.words import WHITE_SPACE, PhraseAutomata, chunks, covered, find_words, phrase_codes, starts_phrase

WINDOW_WORDS = 35
# Text that one automaton's documents hold together, on average.
SHARD_BYTES = 8 << 20

PHRASES_SCHEMA = "shard long, phrase long, n long"
KEPT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string, spans array<struct<start_word:long,end_word:long>>"


def _sliding_min(x: np.ndarray, k: int) -> np.ndarray:
    """Smallest of every ``k`` neighbours."""
    size = 1
    while 2 * size <= k:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (k - size)], x[k - size :]) if k > size else x


def _windows(texts: pa.Array, window: int):
    """Per run of rows: its first row and word table, then the code of each window,
    whether it lies in one row, its anchor, and the codes of all half-length phrases.

    A window's anchor is the least code among its half-length phrases, so equal
    windows have equal anchors, and neighbours mostly share theirs.
    """
    half = window // 2 + 1
    for row, data, offsets in chunks(texts):
        words = find_words(data, offsets, WHITE_SPACE, lower=False)
        if len(words.code) >= window:
            halves = phrase_codes(words.code, half)
            anchor = _sliding_min(halves, window - half + 1)
            yield (row, words.first), phrase_codes(words.code, window), starts_phrase(words.first, window), anchor, halves


def _elected(anchor: np.ndarray, whole: np.ndarray, halves: np.ndarray) -> np.ndarray:
    """Codes of the phrases that are the anchor of some window around them, once
    for each place."""
    around = len(halves) - len(anchor)
    highest = ~_sliding_min(~np.pad(np.where(whole, anchor, np.uint64(0)), around), around + 1)
    return halves[(highest == halves) & (highest > 0)]


def _counted(shard: int, codes: list[np.ndarray]) -> pa.Table:
    phrase, n = np.unique(np.concatenate(codes) if codes else np.empty(0, np.uint64), return_counts=True)
    return pa.table({"shard": np.full(len(phrase), shard), "phrase": phrase.view(np.int64), "n": n.astype(np.int64)})


def _recurring(phrases: DataFrame) -> DataFrame:
    """The phrases that occur at least twice over all shards.

    A shard sends a phrase once, with its count, so the rows of the most
    frequent phrase are no more than the shards.
    """
    total = F.sum("n").over(Window.partitionBy("phrase"))
    return phrases.withColumn("total", total).where("total > 1").select("shard", "phrase")


def _contains(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which codes stand in the sorted ``table``."""
    if not len(table):
        return np.zeros(len(codes), bool)
    return table[np.minimum(np.searchsorted(table, codes), len(table) - 1)] == codes


def _sorted_codes(phrases: pa.Table) -> np.ndarray:
    return np.sort(phrases["phrase"].to_numpy().view(np.uint64))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word of a ``window``-word sequence that occurs elsewhere too.

    Words are runs of other characters than ASCII white space, unchanged.
    Documents are spread over shards of about ``SHARD_BYTES`` of text.

    1. Every window elects an anchor phrase from its own words (about a tenth
       of all positions).  Counting these leaves the few that recur.
    2. Only windows around recurring anchors are counted, which confirms the
       passages that do recur, each sent once per shard.
    3. Each shard compiles its confirmed passages into an Aho-Corasick
       automaton and streams its documents through it; every occurrence
       found is removed.

    The three steps read one shuffle of the documents.  Windows are judged on
    the input, and overlapping occurrences in one document count.  Returns,
    per input row, the word counts, the words kept, joined by one space, and
    the removed word ranges.  Null and empty texts, and those shorter than
    the window, lose nothing.  Repeated rows are copies of each other; other
    columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shard = F.pmod(F.xxhash64(id_col), F.lit(1 + size // SHARD_BYTES))
    parts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), shard.alias("shard")).groupBy("shard")

    def anchors(table: pa.Table) -> pa.Table:
        return _counted(table["shard"][0].as_py(), [_elected(anchor, whole, halves) for _, _, whole, anchor, halves in _windows(table["text"], window)])

    def passages(table: pa.Table, recurring: pa.Table) -> pa.Table:
        if not len(table):
            return _counted(0, [])
        known = _sorted_codes(recurring)
        return _counted(table["shard"][0].as_py(), [codes[whole][_contains(known, anchor[whole])] for _, codes, whole, anchor, _ in _windows(table["text"], window)])

    def locate(table: pa.Table, recurring: pa.Table) -> pa.Table:
        return _locate(table, _sorted_codes(recurring), window)

    common = _recurring(parts.applyInArrow(anchors, PHRASES_SCHEMA)).groupBy("shard")
    confirmed = _recurring(parts.cogroup(common).applyInArrow(passages, PHRASES_SCHEMA)).groupBy("shard")
    return parts.cogroup(confirmed).applyInArrow(locate, KEPT_SCHEMA)


def _locate(table: pa.Table, known: np.ndarray, window: int) -> pa.Table:
    """Find the recurring passages of one shard, and keep the other words.

    Only the stretches of text that ``known`` windows cover are searched, as no
    passage occurs elsewhere.
    """
    words = [(text.as_py() or "").encode().split() for text in table["text"]]
    passages, stretches = set(), [[] for _ in words]
    for (row, first), codes, whole, _, _ in _windows(table["text"], window):
        starts = np.flatnonzero(whole & _contains(known, codes))
        rows = np.searchsorted(first, starts, "right") - 1
        starts_in_row = starts - first[rows]
        # Windows side by side cover a run of overlapping ones, with its last.
        run = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
        since = np.arange(len(starts)) - np.repeat(run, np.diff(run, append=len(starts)))
        chosen = (since % window == 0) | (np.diff(starts, append=np.iinfo(np.int64).max) != 1)
        for at, start in zip(rows[chosen].tolist(), starts_in_row[chosen].tolist()):
            passages.add(tuple(words[row + at][start : start + window]))
        # Windows that share words lie in one stretch; those of different rows never do.
        begins = np.diff(starts, prepend=-window) >= window
        ends = np.diff(starts, append=np.iinfo(np.int64).max) >= window
        for at, start, last in zip(rows[begins].tolist(), starts_in_row[begins].tolist(), starts_in_row[ends].tolist()):
            stretches[row + at].append((start, last + window))
    automata = PhraseAutomata((passage, None) for passage in passages)
    removed, kept, spans = [], [], []
    for text, parts in zip(words, stretches):
        found = [(a + start, a + end) for a, b in parts for start, end, _ in automata.find(text[a:b])]
        if found:
            gone = covered(len(text), found)
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
            removed.append(int(gone.sum()))
            spans.append([{"start_word": a, "end_word": b} for a, b in edges.tolist()])
            text = [text[i] for i in np.flatnonzero(~gone)]
        else:
            removed.append(0)
            spans.append([])
        kept.append(b" ".join(text).decode())
    span = pa.struct([("start_word", pa.int64()), ("end_word", pa.int64())])
    return pa.table({
        "doc_id": table["doc_id"], "n_words": pa.array(map(len, words), pa.int64()), "n_removed": pa.array(removed, pa.int64()),
        "kept_text": pa.array(kept, pa.string()), "spans": pa.array(spans, pa.list_(span)),
    })


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document, with a digest of those kept."""
    kept = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
