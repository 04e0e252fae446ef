"""Find near-duplicate embeddings by random-hyperplane hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.graph import connected_components
from tarmac.workspace import cut_lineage

MIN_COSINE = 0.9
# Chance that a pair just at the threshold shares a bucket in some table.
RECALL = 0.9995
# Vectors that share a bucket by chance, and that one task compares at once.
BUCKET_ROWS = 1024
BLOCK_ROWS = 4096
# Further hyperplanes, whose sides make a short sketch of a vector.
SKETCH_BITS = 128
# Vectors that are hashed at a time.
HASH_ROWS = 1024
SEED = 11


def hash_sizes(n: int, min_cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Bits per table and number of tables for ``n`` vectors."""
    bits = min(31, max(4, math.ceil(math.log2(max(1, n) / BUCKET_ROWS))))
    same = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same)) if same < 1 else 1


def _signatures(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Bucket of each vector in each table: the sides of ``bits`` hyperplanes."""
    planes = np.random.default_rng([SEED, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    sides = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (sides @ (1 << np.arange(bits))).astype(np.uint32)


def _sketches(vectors: np.ndarray) -> np.ndarray:
    """The sides of ``SKETCH_BITS`` further hyperplanes, as two numbers each."""
    planes = np.random.default_rng([SEED, vectors.shape[1], SKETCH_BITS]).standard_normal((vectors.shape[1], SKETCH_BITS))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)


def _most_differing(min_cosine: float) -> float:
    """Sides that the sketches of linked vectors may differ in, six standard
    deviations above the mean."""
    share = math.acos(min_cosine) / math.pi
    return SKETCH_BITS * share + 6 * math.sqrt(SKETCH_BITS * share * (1 - share))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest number reachable by the links ``i``-``j`` (given both ways)."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, i, root[j])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors of equal length as matrices of at most ``HASH_ROWS`` rows, with
    their places in the column."""
    lengths = np.array(column.value_lengths())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        for some in range(0, len(own), HASH_ROWS):
            at = own[some : some + HASH_ROWS]
            yield at, flat[starts[at][:, None] + np.arange(length)]


def _buckets(length: int, signs: np.ndarray) -> np.ndarray:
    """Numbers of the buckets, which vectors of other lengths don't share."""
    return (np.int64(length) << 44) + (np.arange(signs.shape[1]) << 32) + signs


def _tiles(placed: DataFrame) -> GroupedData:
    """Rows grouped by bucket; of buckets too large for one comparison, by pairs
    of blocks."""
    full = placed.groupBy("bucket").count().where(F.col("count") > BLOCK_ROWS)
    full = full.select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("first_id"), blocks)
    tiles = placed.join(full, "bucket", "left").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    tiles = tiles.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    return tiles.drop("blocks", "other").groupBy("bucket", "low", "high")


def _alike(tile: pa.Table, most: float) -> pa.Table:
    """The rows of a tile with a sketch that differs little from another one's."""
    n, between = len(tile), tile["low"][0].as_py() != tile["high"][0].as_py()
    a, b = (tile[name].to_numpy().view(np.uint64) for name in ("sketch_a", "sketch_b"))
    own = tile["own"].to_numpy()
    found = np.zeros(n, bool)
    for start in range(0, n, 256):
        rows = slice(start, start + 256)
        near = np.bitwise_count(a[rows, None] ^ a) + np.bitwise_count(b[rows, None] ^ b) <= most
        if between:
            near &= own[rows, None] != own
        else:
            near[np.arange(len(near)), start + np.arange(len(near))] = False
        found[rows] = near.any(axis=1)
    return tile.select(["bucket", "first_id"]).filter(pa.array(found))


def similar_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is ``min_cosine`` or more; one row per input row.

    Equal vectors are compared once, with their number as weight.  The others
    meet in the buckets of several hash tables, whose number follows from the
    table size so that a link at the threshold is missed with a chance of
    1 - ``RECALL``, and a closer one far less.

    1. Only ids and short sketches travel to the buckets.  Vectors whose
       sketch is like no other one there are done with.
    2. The rest, near duplicates and few others, are sent to the buckets where
       they have company.  Every pair that meets is verified in double
       precision and counted in the first table where it meets.

    Buckets beyond ``BLOCK_ROWS`` are compared block by block.

    Returns ``vec_id``, ``n_links`` (other rows linked directly) and
    ``component_id`` (the smallest id that links reach).  Vectors that are
    null, empty or zero, or hold null or non-finite components, link with
    nothing; vectors of different lengths neither.  Repeated rows are copies
    and link with each other.  Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), usable.alias("usable"))
    distinct = cut_lineage(rows.where("usable").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    bits, tables = hash_sizes(distinct.count(), min_cosine)

    def place(batches):
        for batch in batches:
            for at, matrix in _matrices(batch.column("vector")):
                unit = _unit(matrix.astype(np.float64))
                ids, sketches = batch.column("first_id").take(pa.array(at)), _sketches(unit)
                for table, buckets in enumerate(_buckets(matrix.shape[1], _signatures(unit, bits, tables)).T):
                    yield pa.record_batch([pa.array(buckets), ids, pa.array(sketches[:, 0]), pa.array(sketches[:, 1])], names=["bucket", "first_id", "sketch_a", "sketch_b"])

    def send(batches):
        for batch in batches:
            for at, matrix in _matrices(batch.column("vector")):
                signs = _signatures(_unit(matrix.astype(np.float64)), bits, tables)
                buckets = _buckets(matrix.shape[1], signs)
                wanted = [np.isin(own, batch.column("buckets")[i].values.to_numpy()) for own, i in zip(buckets, at.tolist(), strict=True)]
                row, table = np.nonzero(np.array(wanted))
                for some in range(0, len(row), HASH_ROWS):
                    own, to = row[some : some + HASH_ROWS], table[some : some + HASH_ROWS]
                    taken = pa.array(at[own])
                    yield pa.record_batch({
                        "bucket": pa.array(buckets[own, to]), "first_id": batch.column("first_id").take(taken), "copies": batch.column("copies").take(taken),
                        "vector": pa.array([matrix[i].tobytes() for i in own], pa.binary()), "signs": pa.array([signs[i].tobytes() for i in own], pa.binary()),
                    })

    kind = np.float32 if dict(vectors.dtypes)[vector_col] == "array<float>" else np.float64
    if kind == np.float64:
        distinct = distinct.withColumn("vector", F.col("vector").cast("array<double>"))
    most = _most_differing(min_cosine)

    def alike(tile: pa.Table) -> pa.Table:
        return _alike(tile, most)

    def compare(tile: pa.Table) -> pa.Table:
        return _compare(tile, kind, min_cosine)

    sketched = distinct.mapInArrow(place, "bucket long, first_id long, sketch_a long, sketch_b long")
    company = _tiles(sketched).applyInArrow(alike, "bucket long, first_id long").groupBy("first_id").agg(F.collect_set("bucket").alias("buckets"))
    placed = distinct.join(company, "first_id").mapInArrow(send, "bucket long, first_id long, copies long, vector binary, signs binary")
    found = cut_lineage(_tiles(cut_lineage(placed)).applyInArrow(compare, "first_id long, links long, root long"))
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    summary = distinct.join(links, "first_id", "left").join(components, F.col("first_id") == F.col("node"), "left")
    summary = summary.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    key = F.when(F.col("usable"), F.col("vector"))
    if kind == np.float64:
        key = key.cast("array<double>")
    out = rows.select("vec_id", key.alias("vector")).join(summary, "vector", "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _compare(tile: pa.Table, kind: type, min_cosine: float) -> pa.Table:
    """Links within a bucket's block, or between two of its blocks."""
    n, low, high = len(tile), tile["low"][0].as_py(), tile["high"][0].as_py()
    ids, copies, own = (tile[name].to_numpy() for name in ("first_id", "copies", "own"))
    matrix = _unit(np.frombuffer(b"".join(tile["vector"].to_pylist()), kind).reshape(n, -1).astype(np.float64))
    signs = np.frombuffer(b"".join(tile["signs"].to_pylist()), np.uint32).reshape(n, -1)
    table = (tile["bucket"][0].as_py() >> 32) & 0xFFF
    pairs = []
    for start in range(0, n, 512):
        i, j = np.nonzero(matrix[start : start + 512] @ matrix.T >= min_cosine)
        i += start
        new = i != j if low == high else own[i] != own[j]
        i, j = i[new], j[new]
        for earlier in range(table):
            new = signs[i, earlier] != signs[j, earlier]
            i, j = i[new], j[new]
        pairs.append((i, j))
    i, j = (np.concatenate(side) for side in zip(*pairs, strict=True))
    links = np.bincount(i, copies[j], n).astype(np.int64)
    some = np.flatnonzero(links)
    return pa.table({"first_id": ids[some], "links": links[some], "root": ids[_roots(n, i, j)[some]]})


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding; the first of each group is kept."""
    found = similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
