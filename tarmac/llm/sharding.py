"""Pack documents into shards of near equal size, keeping equal texts together."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.workspace import cut_lineage

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
# Groups below 1 / ITEMS_PER_SHARD of a shard are packed by the bundle.
ITEMS_PER_SHARD = 250
SLOT_ROWS = 500_000


class OpenBins:
    """Remaining capacities of bins in a balanced search tree (a treap)."""

    def __init__(self, seed: int = 5):
        self.root, self.random = None, random.Random(seed)

    def add(self, room: int, number: int) -> None:
        low, high = _split(self.root, (room, number))
        self.root = _merge(_merge(low, [(room, number), self.random.random(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, number) with the least room for ``size``."""
        low, high = _split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        node = high
        while node[2]:
            node = node[2]
        _, rest = _split(high, (node[0][0], node[0][1] + 1))
        self.root = _merge(low, rest)
        return node[0]


def _split(node: list | None, key: tuple) -> tuple[list | None, list | None]:
    """Entries below ``key``, and the others."""
    if node is None:
        return None, None
    entry, priority, left, right = node
    if entry < key:
        low, high = _split(right, key)
        return [entry, priority, left, low], high
    low, high = _split(left, key)
    return low, [entry, priority, high, right]


def _merge(low: list | None, high: list | None) -> list | None:
    if low is None or high is None:
        return low or high
    if low[1] > high[1]:
        return [low[0], low[1], low[2], _merge(low[3], high)]
    return [high[0], high[1], _merge(low, high[2]), high[3]]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each size; the sizes must come in falling order.

    Each enters the bin with the least room that still takes it, or a new one.
    """
    bins, n, placed = OpenBins(), 0, []
    for size in sizes:
        room, number = bins.take_tightest(size) or (capacity, n)
        n = max(n, number + 1)
        placed.append(number)
        bins.add(room - size, number)
    return placed


def pack(sizes: list[int], shards: int) -> list[int]:
    """Spread sizes, in falling order, over ``shards`` bins of the least capacity
    that holds them.

    A size above the mean of what is left gets a bin of its own first.
    """
    alone, left = 0, sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) > left:
        left -= sizes[alone]
        alone += 1
    rest, bins, slack = sizes[alone:], shards - alone, 0.0
    while True:
        placed = best_fit_decreasing(rest, max([*rest[:1], int(left / bins * (1 + slack)) + 1]))
        if max(placed, default=0) < bins:
            return [*range(alone), *(alone + number for number in placed)]
        slack = slack * 1.5 + 0.0005


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard from 0 to ``shards`` - 1 and a slot in it.

    A document's size is its UTF-8 bytes and a constant overhead.  Equal texts
    stay in one shard, so a shard exceeds the mean only when one such group
    does.  Groups go by best fit, largest first.  Those of a small fraction of
    a shard are first put into bundles by hash, so that the driver packs at
    most 2 * ``ITEMS_PER_SHARD`` items a shard, whatever the number of rows.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, which
    counts a shard's rows from 0 without gaps.  A null text counts as empty.
    Repeated rows are each placed, in one shard.  Other columns are ignored;
    an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
    ))
    n_rows, total = rows.agg(F.count(F.lit(1)), F.sum("size")).first()
    items = shards * ITEMS_PER_SHARD
    key = ["text_key", "text_crc32"]
    groups = rows.groupBy(*key).agg(F.sum("size").alias("bytes"))
    large = F.col("bytes") * items >= (total or 0)
    bundle = F.pmod(F.xxhash64(*key), F.lit(items))
    # Both lists are bounded: sizes of at least total / items, and the bundles.
    packed = [(r.bytes, *r[:2], None) for r in groups.where(large).select(*key, "bytes").collect()]
    packed += [(r.bytes, None, None, r.bundle) for r in groups.where(~large).groupBy(bundle.alias("bundle")).agg(F.sum("bytes").alias("bytes")).collect()]
    packed.sort(key=lambda item: (-item[0], *(x if x is not None else -1 for x in item[1:])))
    places = [(*item[1:], shard) for item, shard in zip(packed, pack([item[0] for item in packed], shards), strict=True)]
    spark = docs.sparkSession
    own = spark.createDataFrame([(a, b, s) for a, b, c, s in places if c is None], "text_key long, text_crc32 long, own int")
    pooled = spark.createDataFrame([(c, s) for _, _, c, s in places if c is not None], "bundle long, pooled int")
    placed = rows.join(F.broadcast(own), key, "left").withColumn("bundle", bundle).join(F.broadcast(pooled), "bundle", "left")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 + n_rows // SLOT_ROWS))
    placed = placed.select("doc_id", "size", "text_crc32", F.coalesce("own", "pooled").alias("shard"), part.alias("part"))
    # Slots are counted within parts of a shard, each starting where the last one ends.
    ends = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    slot = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    numbered = placed.withColumn("slot", slot).join(ends.select("shard", "part", before.alias("before")), ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("before")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of near equal bytes over all documents."""
    placed = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
