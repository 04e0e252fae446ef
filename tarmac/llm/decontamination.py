"""Find benchmark questions and answers inside a text corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import ALPHANUMERIC_BYTES, NOT_ALPHANUMERIC, PhraseAutomata, chunks, covered, find_words
from tarmac.workspace import cut_lineage

WINDOW_WORDS = 10
# Items whose windows are kept in memory at a time, in the driver and every task.
ITEM_BLOCK_BYTES = 4 << 20

LEAK_SCHEMA = (
    "doc_id long, n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start_byte:long,end_byte:long>>"
)
FOUND_TYPE = "array<struct<start:long,end:long,items:array<string>>>"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(ALPHANUMERIC_BYTES).split()


def _windows(items: list, size: int) -> dict[tuple, list[str]]:
    """Each distinct window with the ids of the items that hold it."""
    found: dict[tuple, set] = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            found.setdefault(tuple(words[i : i + size]), set()).update([] if item is None else [str(item)])
    return {window: sorted(names) for window, names in found.items()}


def _window_blocks(items: DataFrame, window: int, text_col: str, item_col: str) -> Iterator[dict[tuple, list[str]]]:
    """The windows of all items, in blocks of about ``ITEM_BLOCK_BYTES`` of text
    that are read one after the other."""
    size = items.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(1, -(-size // ITEM_BLOCK_BYTES))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64(text_col), F.lit(blocks)) == block) if blocks > 1 else items
        yield _windows([tuple(row) for row in own.select(item_col, text_col).collect()], window)


def _text_key(text_col: str) -> list[Column]:
    return [F.xxhash64(text_col).alias("key_hash"), F.octet_length(text_col).alias("key_size")]


def _hits(docs: DataFrame, blocks: Iterator[dict], text_col: str) -> DataFrame:
    """The texts that hold windows of any block, by their key, with all places.

    Each block's windows read the whole corpus once, and what they find is
    stored before the next block is loaded.
    """
    texts, found = docs.select(*_text_key(text_col), text_col), []
    for windows in blocks:

        def locate(batches, windows=windows):
            automata = PhraseAutomata(windows.items())
            for batch in batches:
                places = [[{"start": a, "end": b, "items": names} for a, b, names in automata.find(_words(text.as_py()))] for text in batch.column(2)]
                hit = pa.array([len(own) > 0 for own in places], pa.bool_())
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(places, _FOUND)], names=["key_hash", "key_size", "found"]).filter(hit)

        found.append(cut_lineage(texts.mapInArrow(locate, f"key_hash long, key_size int, found {FOUND_TYPE}").dropDuplicates(["key_hash", "key_size"])))
    return reduce(DataFrame.union, found).groupBy("key_hash", "key_size").agg(F.flatten(F.collect_list("found")).alias("found"))


_FOUND = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("items", pa.list_(pa.string()))]))


def benchmark_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Locate benchmark windows in every document, one row per document.

    Words are runs of letters and digits, A-Z in lower case.  A window is
    ``window`` consecutive words of an item, or all words of a shorter one.
    All windows form one automaton, which reads each whole text once; more
    than ``ITEM_BLOCK_BYTES`` of items are scanned for in blocks.
    Returns the document's id, its word count, the words inside any found
    window (``n_hit``), the ids of those windows' items and the byte ranges
    of the original UTF-8 text that they cover.

    Null and empty texts have no words; null and empty items no windows; items
    without an id are found but not named.  Repeated rows are each reported.
    No items: nothing is hit.  Other columns of the inputs are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = _window_blocks(items, window, text_col, item_col)
    first, second = next(blocks), next(blocks, None)
    if second is not None:
        hits = _hits(texts, chain([first, second], blocks), "text")
        on = (F.xxhash64("text") == F.col("key_hash")) & (F.octet_length("text") == F.col("key_size"))
        texts = texts.join(hits, on, "left").select("doc_id", "text", "found")

    def report(batches):
        automata = PhraseAutomata(first.items()) if second is None else None
        for batch in batches:
            n_words, n_hit, names, spans = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                data = (text.as_py() or "").encode()
                words = data.translate(ALPHANUMERIC_BYTES).split()
                if automata:
                    found = list(automata.find(words))
                else:
                    found = [(f["start"], f["end"], f["items"]) for f in batch.column(2)[row].as_py() or []]
                n_words.append(len(words))
                if not found:
                    n_hit.append(0), names.append([]), spans.append([])
                    continue
                hit = covered(len(words), ((a, b) for a, b, _ in found))
                n_hit.append(int(hit.sum()))
                names.append(sorted({name for _, _, of in found for name in of}))
                spans.append(_byte_spans(data, hit))
            yield pa.record_batch(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(names, pa.list_(pa.string())),
                 pa.array(spans, pa.list_(pa.struct([("start_byte", pa.int64()), ("end_byte", pa.int64())])))],
                names=["doc_id", "n_words", "n_hit", "item_ids", "spans"],
            )

    return texts.mapInArrow(report, LEAK_SCHEMA)


def without_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs``, with all columns, whose text holds no window that
    ``benchmark_leaks`` would find."""
    blocks = _window_blocks(items, window, text_col, item_col)
    windows, second = next(blocks), next(blocks, None)
    if second is not None:
        hits = _hits(docs, chain([windows, second], blocks), text_col)
        on = (F.xxhash64(docs[text_col]) == hits["key_hash"]) & (F.octet_length(docs[text_col]) == hits["key_size"])
        return docs.join(hits, on, "left_anti")
    at = docs.columns.index(text_col)

    def clean(batches):
        automata = PhraseAutomata(windows.items())
        for batch in batches:
            words = (_words(text.as_py()) for text in batch.column(at))
            yield batch.filter(pa.array([next(iter(automata.find(own)), None) is None for own in words], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def _byte_spans(data: bytes, hit) -> list[dict]:
    """Byte ranges, in the original text, of the runs of hit words."""
    _, chars, offsets = next(chunks(pa.array([data.decode()]), len(data) + 1))
    words = find_words(chars, offsets, NOT_ALPHANUMERIC, lower=True)
    spans: list[dict] = []
    for i in hit.nonzero()[0]:
        if spans and i and hit[i - 1]:
            spans[-1]["end_byte"] = int(words.end[i])
        else:
            spans.append({"start_byte": int(words.start[i]), "end_byte": int(words.end[i])})
    return spans


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, with the hit words counted
    and the items' sorted ids as one digest."""
    leaks = benchmark_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return leaks.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
