"""Join documents whose word n-grams overlap, as a blocked sparse matrix product.

The incidence matrix has a row per document and a column per n-gram.  It is
dealt out in blocks of columns to count each n-gram's documents, and the few
rows that can have a partner meet again in blocks of rows, where products of
sparse rows give the overlaps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.graph import connected_components
from tarmac.llm.words import WHITE_SPACE, binary, chunks, find_words, join, mix, phrase_codes
from tarmac.workspace import cut_lineage

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Matrix entries in one block, on average.
BLOCK_ENTRIES = 2_000_000
# Orders rows without an id after all others.
LAST_ID = (1 << 63) - 1

SIZE_SCHEMA = "doc_id long, text_key long, n_shingles long, sum1 long, sum2 long"


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Each row's distinct shingles as sorted codes.

    A row of fewer than ``k`` words, but not none, is one shingle.
    """
    sets = []
    for _, data, offsets in chunks(texts):
        words = find_words(data, offsets, WHITE_SPACE, lower=True)
        codes = phrase_codes(words.code, k)
        for first, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if stop - first >= k:
                sets.append(np.unique(codes[first : stop - k + 1]))
            else:
                sets.append(join(phrase_codes(words.code[first:stop], stop - first), np.uint64(stop - first)) if stop > first else codes[:0])
    return sets


def _summary(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size and two sums of codes; equal sets have equal ones."""
    sums = np.array([(s.sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()) for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
    return np.array([len(s) for s in sets], np.int64), sums[:, 0], sums[:, 1]


def _at_least(n: np.ndarray, percent: int) -> np.ndarray:
    """The smallest overlap that a set of ``n`` needs with any partner."""
    return -(-n * percent // 100)


def jaccard_groups(docs: DataFrame, k: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose ``k``-word shingle sets have a Jaccard similarity of
    ``min_percent`` / 100 or more, directly or through others.

    1. Documents with equal sets form a class; one stands for all of them.
    2. Blocks of columns: each shingle's documents are counted.  A document
       goes on only if it shares as many shingles as any partner must have in
       common with it, which its size gives.
    3. Documents that share one of their rarest shingles (as many as a
       partner could miss, and one) are brought together.
    4. Blocks of rows: overlaps are summed shingle by shingle, and pairs below
       the bound of their sizes are dropped.  Documents that are already
       linked aren't compared with each other, so that a group of near
       copies costs about one comparison each.

    Words are runs of other characters than ASCII white space, A-Z in lower
    case.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that links reach.  Texts without words, and null, link with
    nothing.  Rows without an id link like others; ``component_id`` is null
    only if no row that links reach has an id.  Repeated rows are copies and
    each returned; rows that share an id but not their text are told apart.
    Other columns are ignored.
    """
    return grouped_rows(docs, k, min_percent, id_col, text_col).select("doc_id", "n_shingles", "component_id")


def grouped_rows(docs: DataFrame, k: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``jaccard_groups`` with what finds a row again when ids are null or repeated.

    Adds ``text_key``, the text's xxhash64, and ``is_first``: whether id and
    text are those of the group's first row, by id, null last, and then by
    ``text_key``.  Repeated rows are all first, or none.
    """
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    docs = keyed.drop("text_key")

    def measure(batches):
        for batch in batches:
            sums = map(pa.array, _summary(shingle_sets(batch.column(1), k)))
            yield pa.record_batch([batch.column(0), batch.column(2), *sums], names=["doc_id", "text_key", "n_shingles", "sum1", "sum2"])

    sizes = cut_lineage(keyed.mapInArrow(measure, SIZE_SCHEMA))
    same = ["n_shingles", "sum1", "sum2"]
    classes = sizes.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")).alias("first"))
    classes = cut_lineage(classes.withColumn("class_id", F.monotonically_increasing_id()))
    entries = classes.agg(F.sum("n_shingles")).first()[0] or 0
    column_bits = max(0, (entries // BLOCK_ENTRIES).bit_length())

    shared = docs.mapInArrow(_column_blocks(k, column_bits), "part long, block long, head binary, counts binary, codes binary")
    shared = shared.groupBy("block").applyInArrow(_count_columns, "part long, block long, head binary, counts binary, codes binary, ranks binary")
    rows = shared.groupBy("part").applyInArrow(_rows_with_partners(column_bits, min_percent), "doc_id long, n_shingles long, sum1 long, sum2 long, codes binary, ranks binary")
    # Each class goes on with the row of its smallest id.
    key = ["doc_id", *same]
    rows = rows.join(classes.select(F.coalesce("first.doc_id", F.lit(LAST_ID)).alias("doc_id"), *same, "class_id"), key).dropDuplicates(key)
    rows = cut_lineage(rows.select("class_id", "n_shingles", "codes", "ranks"))

    near = rows.mapInArrow(_rarest(min_percent), "shingle long, class_id long")
    near = near.join(near.groupBy("shingle").agg(F.min("class_id").alias("first_id")), "shingle")
    clusters = connected_components(near.select(F.col("class_id").alias("a"), F.col("first_id").alias("b")))

    rows = rows.drop("ranks").join(clusters.select(F.col("node").alias("class_id"), F.col("component").alias("cluster")), "class_id")
    blocks = rows.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("codes")) / (8 * BLOCK_ENTRIES)).alias("blocks"))
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks"))
    tiles = rows.join(blocks, "cluster").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tiles = tiles.select("class_id", "n_shingles", "codes", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "blocks")
    # Small clusters share a task; the tiles of a large one are spread.
    packs = 1 + entries // BLOCK_ENTRIES
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(packs))).otherwise(F.xxhash64("cluster", "low", "high"))
    links = tiles.withColumn("pack", pack).drop("blocks").groupBy("pack").applyInArrow(_multiply(min_percent), "a long, b long")
    components = connected_components(links)

    reached = components.join(classes.select(F.col("class_id").alias("node"), "first"), "node")
    reached = reached.join(reached.groupBy("component").agg(F.min("first").alias("reached_first")), "component")
    classes = classes.join(reached.select(F.col("node").alias("class_id"), "reached_first"), "class_id", "left")
    classes = classes.select(*same, F.coalesce("reached_first", "first").alias("first"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return sizes.join(classes, same, "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), (F.isnull("first") | is_first).alias("is_first"),
    )


def _column_blocks(k: int, bits: int):
    """Deal the entries of each batch of documents to blocks of columns.

    A block gets its entries' codes in order of the documents, and how many
    each document has; the documents' ids, sizes and sums go along once.
    """

    def deal(batches):
        for number, batch in enumerate(batches):
            sets = shingle_sets(batch.column(1), k)
            n, *sums = _summary(sets)
            ids = batch.column(0).fill_null(LAST_ID).to_numpy()
            # Of equal sets the smallest id goes on, as it stands for their class.
            by_id = np.argsort(ids, kind="stable")
            _, once = np.unique(np.stack([n, *sums])[:, by_id], axis=1, return_index=True)
            once = by_id[once]
            once = once[n[once] > 0]
            if not len(once):
                continue
            codes = np.concatenate([sets[i] for i in once])
            row = np.repeat(np.arange(len(once)), n[once])
            block = (codes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(codes), np.int64)
            part = (TaskContext.get().partitionId() << 32) + number
            order = np.argsort(block, kind="stable")
            codes, row = codes[order], row[order]
            edges = np.searchsorted(block[order], np.arange((1 << bits) + 1))
            for b in range(1 << bits):
                first, stop = edges[b], edges[b + 1]
                with_head = b == part % (1 << bits)
                if stop > first or with_head:
                    kept = codes[first:stop] << np.uint64(bits)
                    yield pa.record_batch({
                        "part": [part], "block": [b], "head": [binary(np.stack([ids, n, *sums])[:, once]) if with_head else None],
                        "counts": [binary(np.bincount(row[first:stop], minlength=len(once)).astype(np.uint32))],
                        # 48 bits of a code, beside the block's own, tell shingles apart.
                        "codes": [binary((kept >> np.uint64(32)).astype(np.uint32)) + binary((kept >> np.uint64(16)).astype(np.uint16))],
                    }, schema=pa.schema([("part", pa.int64()), ("block", pa.int64()), ("head", pa.binary()), ("counts", pa.binary()), ("codes", pa.binary())]))

    return deal


def _unpack(codes: bytes) -> np.ndarray:
    n = len(codes) // 6
    return (np.frombuffer(codes, np.uint32, n).astype(np.uint64) << np.uint64(16)) | np.frombuffer(codes, np.uint16, n, 4 * n)


def _count_columns(block: pa.Table) -> pa.Table:
    """Keep a block's entries whose shingle has more than one document, with a
    rank that grows with the number of documents."""
    parts = [_unpack(codes) for codes in block["codes"].to_pylist()]
    _, column, n = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    rank = np.minimum(255, 8 * np.log2(n)).astype(np.uint8)[column]
    counts, codes, ranks, at = [], [], [], 0
    for part, number in zip(parts, block["counts"].to_pylist(), strict=True):
        own = rank[at : at + len(part)]
        at += len(part)
        number = np.frombuffer(number, np.uint32)
        shared = own > 0
        counts.append(binary(np.bincount(np.repeat(np.arange(len(number)), number)[shared], minlength=len(number)).astype(np.uint32)))
        codes.append(binary(part[shared]))
        ranks.append(binary(own[shared]))
    return pa.table({"part": block["part"], "block": block["block"], "head": block["head"], "counts": pa.array(counts, pa.binary()), "codes": pa.array(codes, pa.binary()), "ranks": pa.array(ranks, pa.binary())})


def _rows_with_partners(bits: int, percent: int):
    """Put a part's documents together again: those with enough shared shingles."""

    def gather(part: pa.Table) -> pa.Table:
        head = next(h for h in part["head"].to_pylist() if h is not None)
        ids, n, sum1, sum2 = np.frombuffer(head, np.int64).reshape(4, -1)
        row = np.concatenate([np.repeat(np.arange(len(ids)), np.frombuffer(c, np.uint32)) for c in part["counts"].to_pylist()])
        codes = np.concatenate([
            (np.frombuffer(c, np.uint64) << np.uint64(16) >> np.uint64(bits)) | (np.uint64(b) << np.uint64(64 - bits) if bits else np.uint64(0))
            for c, b in zip(part["codes"].to_pylist(), part["block"].to_pylist(), strict=True)
        ])
        ranks = np.frombuffer(b"".join(part["ranks"].to_pylist()), np.uint8)
        order = np.argsort(row, kind="stable")
        codes, ranks = codes[order], ranks[order]
        edges = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(ids)))])
        able = np.flatnonzero(np.diff(edges) >= _at_least(n, percent))
        return pa.table({
            "doc_id": ids[able], "n_shingles": n[able], "sum1": sum1[able], "sum2": sum2[able],
            "codes": pa.array([binary(codes[edges[i] : edges[i + 1]]) for i in able], pa.binary()),
            "ranks": pa.array([binary(ranks[edges[i] : edges[i + 1]]) for i in able], pa.binary()),
        })

    return gather


def _rarest(percent: int):
    """The rarest shingles of each document, one more than a partner can lack.

    Partners share at least one of these: in any order that all documents
    follow, the first shingle they share is among them for both.  Shingles
    of a single document come first in that order and are already gone.
    """

    def select(batches):
        for batch in batches:
            ids, shingles = [], []
            for class_id, n, codes, ranks in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                codes = np.frombuffer(codes, np.uint64)
                take = int(n - _at_least(n, percent) + 1 - (n - len(codes)))
                shingles.append(codes[np.lexsort((codes, np.frombuffer(ranks, np.uint8)))[:take]])
                ids.append(np.full(len(shingles[-1]), class_id, np.int64))
            if ids:
                yield pa.record_batch({"shingle": np.concatenate(shingles).view(np.int64), "class_id": np.concatenate(ids)})

    return select


def _multiply(percent: int):
    """Link the documents of each cluster in a task."""

    def link(pack: pa.Table) -> pa.Table:
        pack = pack.sort_by([("cluster", "ascending"), ("low", "ascending"), ("high", "ascending")])
        ids, n, cluster = (pack[name].to_numpy() for name in ("class_id", "n_shingles", "cluster"))
        codes = [np.frombuffer(c, np.uint64) for c in pack["codes"].to_pylist()]
        edges = np.flatnonzero(np.diff(cluster, prepend=cluster[0] - 1, append=cluster[-1] + 1))
        pairs = [_link(ids[a:b], n[a:b], codes[a:b], percent) for a, b in zip(edges[:-1], edges[1:], strict=True) if b - a > 1]
        pairs = np.concatenate([np.empty((0, 2), np.int64), *pairs])
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return link


def _link(ids: np.ndarray, n: np.ndarray, codes: list[np.ndarray], percent: int) -> np.ndarray:
    """Enough links of one cluster to connect all that are linked.

    Takes one document after the other and multiplies its row with those of
    all documents not reached yet.
    """
    sizes = np.array([len(c) for c in codes])
    columns, flat = np.unique(np.concatenate(codes), return_inverse=True)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(columns), bool)
    rest, entries = np.arange(len(ids)), flat
    reached, links = [], []
    while len(rest):
        if not reached:
            reached, entries, rest = [rest[0]], entries[sizes[rest[0]] :], rest[1:]
            continue
        i = reached.pop()
        own = flat[edges[i] : edges[i + 1]]
        marked[own] = True
        starts = np.cumsum(sizes[rest]) - sizes[rest]
        overlap = np.add.reduceat(marked[entries], starts, dtype=np.int64)
        marked[own] = False
        linked = 100 * overlap >= percent * (n[i] + n[rest] - overlap)
        if linked.any():
            new = rest[linked]
            links.append(np.stack([ids[new], np.full(len(new), ids[i])], axis=1))
            reached += new.tolist()
            entries = entries[np.repeat(~linked, sizes[rest])]
            rest = rest[~linked]
    return np.concatenate([np.empty((0, 2), np.int64), *links])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shingle count and near-duplicate group."""
    return jaccard_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
