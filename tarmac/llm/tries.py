"""Merge conversations that begin alike into one tree of shared openings."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.common import join_lookup, small_side
from tarmac.workspace import cut_lineage

# Conversations that end alike are listed in blocks of so many ids.
BLOCK_BITS = 16
# Two fingerprints of a sequence of turns, 128 bits together.
KEY = ["key_a", "key_b"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _openings(turns: DataFrame) -> DataFrame:
    """One row per turn: ``depth``, its characters and the fingerprints of the
    sequence up to it.

    A sequence's fingerprint combines those of its turns with their places,
    so a running aggregate gives it for every opening, however long the
    conversation is.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, 32).alias("begins"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit("|"), role).alias("b"), F.length(text).cast("long").alias("chars"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "begins", "a")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "conv_id", "depth", "chars", F.bit_xor(F.xxhash64("depth", "a")).over(so_far).alias("key_a"), F.bit_xor(F.xxhash64("b", "depth")).over(so_far).alias("key_b"),
    )


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end in each sequence, ascending, with commas.

    Ids are joined block by block, and the blocks of a sequence stream through
    one digest in order, so that no list of ids is ever whole.
    """
    block = F.shiftright("conv_id", BLOCK_BITS)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy(*KEY, block.alias("block")).agg(ids.alias("ids")).repartition(*KEY).sortWithinPartitions(*KEY, "block")

    def digest(batches):
        rows = ((key, ids) for batch in batches for *key, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)), strict=True))
        done = []
        for key, own in groupby(rows, lambda row: row[0]):
            sha, comma = hashlib.sha256(), b""
            for _, ids in own:
                sha.update(comma + ids.encode())
                comma = b","
            done.append({"key_a": key[0], "key_b": key[1], "ends_sha256": sha.hexdigest()})
            if len(done) == 10_000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema)

    schema = pa.schema([("key_a", pa.int64()), ("key_b", pa.int64()), ("ends_sha256", pa.string())])
    return blocks.mapInArrow(digest, "key_a long, key_b long, ends_sha256 string")


def _total(column: str | Column, name: str) -> Column:
    return F.sum(column).cast("long").alias(name)


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all openings (first turns) of conversations, one row per node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    names further ids that may have no turns.  A node is a distinct sequence
    of first turns, compared by role and text; the root is the empty one.

    1. Identical conversations collapse into one sequence with a weight, and
       their ids into a digest.
    2. An anti-join with all openings finds the sequences that no other one
       continues: the leaves.
    3. Each distinct sequence is spelled out into its openings, and these are
       added up with their weights.  The sequence with a node's smallest id
       answers for it, so that every node counts once in sums over subtrees.

    Returns ``conv_id`` (the smallest that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters that need not be stored again: those of each
    node below, itself included, for all its conversations but one) and
    ``ends_sha256`` (digest of the ids that end there).

    Turns without a number come first; those of one number are put in order
    by role and text.  A null role or text is an empty one, rows without
    ``conv_id`` are ignored, and a repeated row is a further turn.  Without
    conversations there are no nodes.  Other columns are ignored.
    """
    openings = cut_lineage(_openings(turns))
    last = F.max_by(F.struct("depth", *KEY), "depth")
    ends = openings.groupBy("conv_id").agg(last.alias("last")).select("conv_id", "last.*")
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        silent = ids.join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", *KEY)]))
    ends = cut_lineage(ends)
    sequences = cut_lineage(ends.groupBy(*KEY, "depth").agg(F.min("conv_id").alias("sequence"), F.count(F.lit(1)).alias("weight")))

    spelled = openings.join(small_side(sequences.select("sequence", "weight", F.col("depth").alias("last"))), F.col("conv_id") == F.col("sequence"))
    root = sequences.select("sequence", "weight", F.col("depth").alias("last"), *[F.lit(0).cast("long").alias(c) for c in ("depth", "chars", *KEY)])
    spelled = cut_lineage(spelled.select(*root.columns).union(root))
    continued = spelled.where("depth < last").select(*KEY).distinct()
    leaves = sequences.join(continued, KEY, "left_anti").select("sequence", F.lit(1).alias("leaf"))
    nodes = spelled.groupBy(*KEY).agg(F.min("sequence").alias("conv_id"), _total("weight", "n_convs"))
    spelled = join_lookup(join_lookup(spelled, nodes, KEY), leaves, "sequence")

    own = F.col("sequence") == F.col("conv_id")
    along = Window.partitionBy("sequence").orderBy("depth")
    saved = F.when(own, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)
    spelled = spelled.select(
        *KEY, "depth", "conv_id", "n_convs", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.lag("conv_id").over(along).alias("parent_conv_id"),
        F.coalesce(F.lead(own.cast("long")).over(along), F.lit(0)).alias("child"),
        F.sum(saved).over(along.rowsBetween(0, Window.unboundedFollowing)).alias("saved"),
    )
    tree = spelled.groupBy(*KEY, "depth", "conv_id", "parent_conv_id", "n_convs").agg(
        _total("child", "n_children"), _total("leaf", "n_leaves"), _total("saved", "saved_tokens"),
    )
    return tree.join(_end_digests(ends), KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
