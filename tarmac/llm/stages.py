"""Operators as steps of a corpus pipeline.

Each step takes (spark, docs, tables_dir) and returns documents with the
columns that came in, but for the last, which returns where each one goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontamination, jaccard, mixing, sharding, toxicity
from tarmac.operators.common import small_side
from tarmac.workspace import cut_lineage


def _same_text(docs: DataFrame, keys: DataFrame) -> Column:
    """Whether rows agree in id, which may be null, and in text."""
    return docs["doc_id"].cast("long").eqNullSafe(keys["key_id"]) & (F.xxhash64(docs["text"]) == keys["text_key"])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that are likelier toxic than not."""
    return toxicity.without_toxic(docs, toxicity.train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    A document without an id is kept only if its whole group has none, and a
    repeated row once.
    """
    rows = jaccard.grouped_rows(docs).where("n_shingles > 0").groupBy(F.col("doc_id").alias("key_id"), "text_key")
    keys = cut_lineage(rows.agg(F.bool_and("is_first").alias("is_first"), F.count(F.lit(1)).alias("n")).where("n > 1 OR NOT is_first"))
    others = small_side(keys)
    single = docs.join(others, _same_text(docs, others), "left_anti")
    repeated = keys.where("is_first")
    if repeated.isEmpty():
        return single
    repeated = small_side(repeated)
    return single.union(docs.join(repeated, _same_text(docs, repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark passage."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def take_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    keys = ["key_id", "key_source", "text_key"]
    copies = mixing.mix_sources(docs).where("copies > 0").withColumnsRenamed({"doc_id": "key_id", "source": "key_source"})
    copies = small_side(cut_lineage(copies.groupBy(*keys).agg(F.max("copies").alias("copies"))))
    rows = docs.select(F.struct(*[F.col(name) for name in docs.columns]).alias("row"))
    same = F.col("row.doc_id").cast("long").eqNullSafe(F.col("key_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    mixed = rows.join(copies, same & F.col("row.source").cast("string").eqNullSafe(F.col("key_source")))
    return mixed.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shard and slot of every document that is left."""
    return sharding.assign_shards(docs)
