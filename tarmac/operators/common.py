"""Small building blocks shared by the report operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import rate_percent
from tarmac.workspace import cut_lineage

# Largest dimension table that is shipped whole to every task.  The airport
# and carrier lists are a few hundred rows; anything above this bound is
# joined by shuffling instead.
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a dimension table for broadcast once its row count is proven small."""
    return F.broadcast(df) if df.count() <= max_rows else df


def ranked_top(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in a leading column.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k
    rows); the numbering window then runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)


def counts_with_delayed(delayed: Column) -> list[Column]:
    """n_flights, n_delayed and delay_rate for a group."""
    return [
        F.count(F.lit(1)).alias("n_flights"),
        F.sum(delayed).cast("bigint").alias("n_delayed"),
    ]


def with_rate(df: DataFrame, part: str = "n_delayed", total: str = "n_flights", name: str = "delay_rate") -> DataFrame:
    """Add ``name`` = 100 * part / total (NULL when total is 0)."""
    return df.withColumn(name, rate_percent(part, total))


def unpivot_codes(df: DataFrame, columns: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per (row, column) with the column's name and its value."""
    return df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in columns])
        )
    )


def join_lookup(big: DataFrame, lookup: DataFrame, key: str, how: str = "left", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a derived lookup (one row per key) onto a large table.

    The lookup is materialised once in the shared checkpoint folder and
    counted; it is broadcast only when that count is within ``max_rows``,
    otherwise both sides are shuffled on the key.
    """
    fixed = cut_lineage(lookup)
    side = F.broadcast(fixed) if fixed.count() <= max_rows else fixed
    return big.join(side, key, how)


def smallest_rows(df: DataFrame, n: int, keys: list[str], sample_rows: int = 1_000_000, seed: int = 7) -> DataFrame:
    """Exactly the ``n`` rows with the smallest ``keys`` (compared in order).

    A plain ``orderBy().limit(n)`` makes every task send up to ``n`` rows to
    one final task.  Instead a cut-off on the first key is chosen from a
    small random sample of that key, an exact count confirms that at least
    ``n`` rows lie at or below it (doubling the sample's share otherwise),
    and only those rows, filtered at the scan, are ranked.  Every one of the
    ``n`` smallest rows lies at or below the cut-off, so the result is exact.
    """
    first = F.col(keys[0])
    total = df.count()
    if total <= n:
        return df
    fraction = min(1.0, sample_rows / total)
    take = int(fraction * n + 4 * (fraction * n) ** 0.5 + 4)
    while True:
        picked = (
            df.select(keys[0]).where(first.isNotNull()).sample(fraction=fraction, seed=seed)
            .orderBy(first).limit(take).agg(F.max(first), F.count(F.lit(1))).first()
        )
        cutoff, got = picked[0], picked[1]
        if cutoff is None or got < take:
            break  # the sample ran out: fall back to ranking every row
        candidates = df.where(first <= F.lit(cutoff))
        if candidates.count() >= n:
            return candidates.orderBy(*keys).limit(n)
        take *= 2
    return df.orderBy(*keys).limit(n)
