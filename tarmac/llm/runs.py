"""Find stretches of text that repeat themselves at a fixed distance.

A run is a stretch of words in which every word equals the one a period
earlier, for at least two periods, and which can't be extended.  Lists,
menus and stuck generators leave such runs behind.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.words import WHITE_SPACE, chunks, covered, find_words, join, phrase_codes
from tarmac.operators.common import BROADCAST_MAX_ROWS
from tarmac.workspace import cut_lineage

MIN_WORDS = 12
# A tile's own part holds at least so many boundaries, and so many words.
TILE_STEPS = 8
TILE_WORDS = 512

TILE_SCHEMA = "doc_id long, text_key long, octave int, tile_start long, own_start long, codes binary"
PIECE_SCHEMA = "doc_id long, text_key long, period long, start long, end long"
RUNS_TYPE = "array<struct<start:long,length:long,period:long>>"
COLLAPSED_SCHEMA = f"doc_id long, n_words long, runs {RUNS_TYPE}, kept_text string"


class Octave(NamedTuple):
    """How texts are tiled to find periods from ``low`` to ``2 * low - 1``.

    Boundaries lie ``step`` words apart, close enough for every run to have one
    in its first part, up to a period before its end.  A tile owns the
    boundaries of ``own`` words, and overlaps its neighbours by ``margin``
    words on each side, so that parts of a run found in two tiles share a
    whole period.
    """

    low: int
    step: int
    own: int
    margin: int


def octave(number: int, min_words: int) -> Octave:
    low = 1 << number
    step = max(low, min_words // 2)
    return Octave(low, step, step * max(TILE_STEPS, -(-TILE_WORDS // step)), 4 * low + min_words)


def _suspects(code: np.ndarray, first: np.ndarray, scale: Octave) -> tuple[np.ndarray, np.ndarray]:
    """Rows and positions of the boundaries beside which half a step of words
    comes again at a distance within the octave.  Every run shows at one."""
    sizes = np.diff(first)
    boundaries = np.where(sizes >= 2 * scale.low, -(-sizes // scale.step), 0)
    row = np.repeat(np.arange(len(sizes)), boundaries)
    at = (np.arange(len(row)) - np.repeat(np.cumsum(boundaries) - boundaries, boundaries)) * scale.step
    half = (scale.step + 1) // 2
    phrase = phrase_codes(code, half)
    if not len(row) or not len(phrase):
        return row[:0], at[:0]
    phrase = np.pad(phrase, (half, 2 * scale.low + 2 * half))
    ahead = np.lib.stride_tricks.sliding_window_view(phrase, scale.low)
    found = np.zeros(len(row), bool)
    begin, end = first[row], first[row + 1]
    for shift in (0, half):  # words before, and from the boundary on
        here = begin + at + shift
        i, period = np.nonzero(ahead[here + scale.low] == phrase[here][:, None])
        period += scale.low
        inside = (begin[i] + at[i] + period + shift <= end[i]) & (at[i] + shift >= half)
        found[i[inside]] = True
    return row[found], at[found]


def _tiles(texts: pa.Array, min_words: int):
    """Cut whole texts into overlapping tiles for each octave of periods, and
    yield (row, octave, first word, first own word, word codes) of those tiles
    that may hold a run."""
    for row, data, offsets in chunks(texts):
        words = find_words(data, offsets, WHITE_SPACE, lower=False)
        longest = int(np.diff(words.first).max())
        number = 0
        while 2 << number <= longest:
            scale = octave(number, min_words)
            rows, at = _suspects(words.code, words.first, scale)
            for own_row, tile in np.unique(np.stack([rows, at // scale.own], axis=1), axis=0).tolist():
                begin, end = int(words.first[own_row]), int(words.first[own_row + 1])
                start = max(0, tile * scale.own - scale.margin)
                stop = min(end - begin, (tile + 1) * scale.own + scale.margin)
                yield row + own_row, number, start, tile * scale.own, words.code[begin + start : begin + stop]
            number += 1


class _Levels:
    """Codes of all phrases of 1, 2, 4, ... words, to compare stretches by."""

    def __init__(self, code: np.ndarray):
        self.length, self.levels = len(code), [(1, code)]
        size = 1
        while 2 * size <= len(code):
            code = join(code[:-size], code[size:])
            size *= 2
            self.levels.append((size, code))

    def z_ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Z-function: equal words from ``i`` and from ``j`` > ``i`` on."""
        same = np.zeros(np.broadcast(i, j).shape, np.int64)
        for size, code in reversed(self.levels):
            fits = j + same + size <= self.length
            same += size * (fits & (code[np.where(fits, i + same, 0)] == code[np.where(fits, j + same, 0)]))
        return same

    def z_back(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The same towards the front: equal words up to ``i`` and up to ``j``."""
        same = np.zeros(np.broadcast(i, j).shape, np.int64)
        for size, code in reversed(self.levels):
            fits = (i - same - size >= 0) & (j <= self.length)
            same += size * (fits & (code[np.where(fits, i - same - size, 0)] == code[np.where(fits, j - same - size, 0)]))
        return same


def _solve(code: np.ndarray, own: int, scale: Octave, min_words: int) -> np.ndarray:
    """Parts of runs within one tile, as rows (period, start, end).

    ``own`` is the place of the tile's first own boundary.  For each boundary
    and period, the Z-functions in both directions give how far the text
    repeats around it.
    """
    levels = _Levels(code)
    at = np.arange(own, min(own + scale.own, len(code)), scale.step)[:, None]
    shift = np.arange(2 * scale.low)
    ahead = levels.z_ahead(at, at + np.maximum(shift, 1))
    period = shift[scale.low :]
    back = levels.z_back(at, at + period)
    equal = ahead[:, scale.low :] + back
    i, k = np.nonzero((equal >= np.maximum(period, min_words - period)) & (at + period <= len(code)))
    parts = np.stack([period[k], at[i, 0] - back[i, k], at[i, 0] + period[k] + ahead[i, scale.low + k]], axis=1)
    parts, chosen = np.unique(parts, axis=0, return_index=True)
    # A period that is itself made of equal parts belongs to a smaller one.
    smallest = []
    for (p, _, _), boundary in zip(parts.tolist(), i[chosen].tolist(), strict=True):
        divisors = np.flatnonzero(p % np.arange(1, p // 2 + 1) == 0) + 1
        smallest.append(not (ahead[boundary, divisors] >= p - divisors).any())
    return parts[np.array(smallest, bool)]


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All runs of at least ``min_words`` words and two periods, one per row.

    1. Texts are cut into overlapping tiles, for each octave of periods into
       tiles of a size that suits it.  Only tiles in which a phrase comes
       again at a fitting distance are kept.
    2. The tiles are spread over the cluster and solved on their own, also
       those of one long text.
    3. Parts of runs meet by document and period, and parts that share a
       whole period are stitched.

    Words are runs of other characters than ASCII white space, numbered from
    0.  Returns ``doc_id``, ``text_key`` (a hash of the text, so that rows
    without an id, or with a repeated one, stay apart), ``start``, ``length``
    and ``period``, the smallest one.  Null, empty and short texts have no
    runs.  Repeated rows are reported once.  Other columns are ignored.
    """

    def cut(batches):
        for batch in batches:
            for row, number, start, own, code in _tiles(batch.column(2), min_words):
                yield pa.record_batch([
                    batch.column(0).slice(row, 1), batch.column(1).slice(row, 1), pa.array([number], pa.int32()),
                    pa.array([start]), pa.array([own]), pa.array([code.tobytes()], pa.binary()),
                ], names=["doc_id", "text_key", "octave", "tile_start", "own_start", "codes"])

    def solve(batches):
        for batch in batches:
            for row in range(len(batch)):
                number, start, own, code = (batch.column(i)[row].as_py() for i in range(2, 6))
                parts = _solve(np.frombuffer(code, np.uint64), own - start, octave(number, min_words), min_words)
                if len(parts):
                    same = pa.array(np.full(len(parts), row))
                    yield pa.record_batch([batch.column(0).take(same), batch.column(1).take(same), pa.array(parts[:, 0]), pa.array(parts[:, 1] + start), pa.array(parts[:, 2] + start)], names=["doc_id", "text_key", "period", "start", "end"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    tiles = texts.mapInArrow(cut, TILE_SCHEMA).repartition("doc_id", "text_key", "octave", "tile_start")
    parts = tiles.mapInArrow(solve, PIECE_SCHEMA)
    key = ["doc_id", "text_key", "period"]
    order = Window.partitionBy(*key).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("new", F.coalesce(F.col("start") + F.col("period") > before, F.lit(True)).cast("long"))
    runs = parts.withColumn("run", F.sum("new").over(order)).groupBy(*key, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.select("doc_id", "text_key", "start", (F.col("end") - F.col("start")).alias("length"), "period")


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the first period of every run and drop the rest, one row per input row.

    Returns ``doc_id``, the number of words, the text's runs in order of start
    and period, and the words kept, joined by one space.  See ``find_runs``
    for odd input; a repeated row gets its result each time.
    """
    found = cut_lineage(find_runs(docs, min_words, id_col, text_col))
    own = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    runs = found.groupBy(F.col("doc_id").alias("run_id"), F.col("text_key").alias("run_key")).agg(own.alias("runs"))
    if found.count() <= BROADCAST_MAX_ROWS:
        runs = F.broadcast(runs)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    joined = texts.join(runs, F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.xxhash64("text") == F.col("run_key")), "left")
    ordered = F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"]))

    def collapse(batches):
        for batch in batches:
            sizes, kept = [], []
            for text, runs in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if runs.is_valid:
                    gone = covered(len(words), [(r["start"] + r["period"], r["start"] + r["length"]) for r in runs.as_py()])
                    words = [words[i] for i in np.flatnonzero(~gone)]
                kept.append(b" ".join(words).decode())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), batch.column(2), pa.array(kept, pa.string())], names=["doc_id", "n_words", "runs", "kept_text"])

    return joined.select("doc_id", "text", ordered.alias("runs")).mapInArrow(collapse, COLLAPSED_SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its runs counted, the longest one (ties go to the smaller
    start, then period), and digests of all runs and of the text without them."""
    found = collapse_runs(docs)
    runs = F.coalesce("runs", F.array().cast(RUNS_TYPE))
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("collapsed_sha256"),
    )
