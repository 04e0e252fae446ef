"""Mix document sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.workspace import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
NEWTON_STEPS = 100
TOLERANCE = 1e-10
ROUNDING_ROWS = 1_000_000
ROUNDING_STARTS = 64


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share all words among the sources by weight, up to ``max_copies`` times
    what each has.

    ``sources`` has ``source`` and ``source_size``.  The weights repeat over
    the sources in code point order, null last.  What a source can't take is
    shared again by weight among the others, which ends at one common level:
    ``target`` = least(cap, weight * level).
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")).cast("double")
    sources = cut_lineage(sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_copies))))
    level, total = 0.0, sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = F.col("weight") * level >= F.col("cap")
        taken, open_weight = sources.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        higher = (total - taken) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-15):
            break
        level = higher
    return sources.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def balanced_rates(sources: DataFrame) -> DataFrame:
    """Add ``rate``, how often each of a source's documents is taken on average.

    Among all rates that meet the targets these stay closest to taking every
    document once, in relative entropy weighted by words.  They have the form
    exp(tilt); Newton steps on the convex dual find each source's tilt, all
    sources at once.
    """
    sources = cut_lineage(sources.withColumn("tilt", F.lit(0.0)))
    for _ in range(NEWTON_STEPS):
        expected = F.col("source_size") * F.exp("tilt")
        gap = F.when(expected > 0, (F.col("target") - expected) / expected).otherwise(0.0)
        sources = cut_lineage(sources.withColumn("tilt", F.col("tilt") + gap).withColumn("gap", F.abs(gap)))
        if (sources.agg(F.max("gap")).first()[0] or 0) < TOLERANCE:
            break
    return sources.withColumn("rate", F.exp("tilt")).drop("tilt", "gap")


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, max_copies: int = MAX_COPIES, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Say how many copies of each document a mix takes, one row per input row.

    Size is the number of words (runs of other characters than ASCII white
    space).  Rates become whole copies by counting along each source's
    documents in a fixed random order; of several counts the one that meets the
    target best is kept, for every million documents.  Repeated runs agree.

    Returns ``doc_id``, ``source``, ``text_key`` (the text's xxhash64),
    ``size``, ``source_size``, ``target`` and ``copies``.  Null and empty texts
    have size 0; null is a source of its own.  Repeated rows are each counted
    and get equal ``copies``, so that id, source and text tell a row's number.
    Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = cut_lineage(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), words.alias("size"), F.xxhash64(text_col).alias("text_key")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    rates = balanced_rates(source_targets(totals.drop("n"), weights, max_copies))
    parts = 1 + sizes.count() // ROUNDING_ROWS
    mixed = sizes.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    mixed = mixed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(parts)))
    place = F.dense_rank().over(Window.partitionBy("source", "part").orderBy(F.xxhash64("doc_id", "size"), "doc_id", "size", "text_key"))
    placed = cut_lineage(mixed.select("doc_id", "text_key", "size", "source", "part", "source_size", "target", F.round("rate", 8).alias("rate"), place.alias("place")))

    def copies(start):
        count = F.floor(F.col("place") * F.col("rate") + start) - F.floor((F.col("place") - 1) * F.col("rate") + start)
        return F.least(count, F.lit(max_copies)).cast("long")

    # Where the count starts is free; each source and part takes the start that meets its target best.
    starts = [i / ROUNDING_STARTS for i in range(ROUNDING_STARTS)]
    misses = [F.struct(F.abs(F.sum((copies(F.lit(start)) - F.col("rate")) * F.col("size"))), F.lit(start).alias("start")) for start in starts]
    best = placed.groupBy("source", "part").agg(F.least(*misses).getField("start").alias("start"))
    best = best.select(F.col("source").alias("of"), F.col("part").alias("of_part"), "start")
    final = placed.join(best, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    return final.select("doc_id", "source", "text_key", "size", "source_size", "target", copies(F.col("start")).alias("copies"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
