"""Per-key winners, global ranks and exact order statistics.

These helpers keep work distributed: winners are aggregates with map-side
partial aggregation (a hot key costs one row per map task, not one huge
group), ranks come from a range-partitioned sort plus per-partition counts,
and the median comes from a bucket histogram instead of one sorted list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WINNER = "_winner"


def pick_per_key(df: DataFrame, keys: list[str], order: list[str], take: str = "min") -> DataFrame:
    """One row per key: the row with the smallest (``take="min"``) or largest ``order`` tuple.

    The order columns come first in the compared struct; remaining columns
    only break ties between rows that are equal in ``order``.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = F.min(packed) if take == "min" else F.max(packed)
    out = df.groupBy(*keys).agg(agg.alias(_WINNER))
    return out.select(*keys, *[F.col(f"{_WINNER}.{c}").alias(c) for c in df.columns if c not in keys])


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order`` without moving all rows to one task.

    Rows are range-partitioned and sorted by ``order`` across many tasks.  A
    monotonically increasing id then records (partition, position within the
    partition); the sorted rows are checkpointed so both uses below see the
    same partitions.  Per-partition counts (one row per partition) give each
    partition's starting offset.  ``order`` must be a total order for the
    ranks to be deterministic.
    """
    from shopflow.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ident = "_ident"
    part = "_part"
    sorted_df = (df.sort(*order)
                 .withColumn(ident, F.monotonically_increasing_id())
                 .checkpoint(eager=True)
                 .withColumn(part, F.shiftright(F.col(ident), 33)))
    offsets = (sorted_df.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
               .select(part, F.coalesce(
                   F.sum("_n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset")))
    local = F.col(ident).bitwiseAND(F.lit((1 << 33) - 1))
    return (sorted_df.join(F.broadcast(offsets), part)
            .withColumn(rank_col, (F.col("_offset") + local + F.lit(1)).cast("int"))
            .drop(part, ident, "_offset"))


BITMAP_BITS = 32768


def lower_median(df: DataFrame, column: str) -> int | None:
    """Exact lower median of the distinct integer values of ``column``; null values do not count.

    The distinct values of each range of 32,768 are counted as the bits of a bitmap.  The counts tell which
    range holds the median, and only its values are then looked up.
    """
    value = F.col(column).cast("long")
    block = F.floor(value / BITMAP_BITS)
    counts = (df.where(value.isNotNull()).groupBy(block.alias("block"))
              .agg(F.bitmap_count(F.bitmap_construct_agg(F.pmod(value, F.lit(BITMAP_BITS)))).alias("n")))
    counts = global_sum(counts, "block", "n").persist()
    try:
        total = counts.agg(F.sum("n")).first()[0]
        if not total:
            return None
        middle = (total + 1) // 2
        found = counts.where((F.col("before") < middle) & (F.col("before") + F.col("n") >= middle)).first()
    finally:
        counts.unpersist()
    values = df.select(value.alias("v")).where(block == found["block"]).distinct()
    return values.orderBy("v").offset(middle - found["before"] - 1).first()["v"]


def global_sum(df: DataFrame, order: str, value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows earlier in ``order``, whose values are unique.

    Rows are summed up within groups of neighbours first, so no task sorts them all.
    """
    group = F.floor(F.col(order) / 4096)
    inside = Window.partitionBy("_group").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    grouped = df.withColumn("_group", group)
    starts = grouped.groupBy("_group").agg(F.sum(value).alias("_sum")).select(
        "_group", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    return grouped.join(starts, "_group").withColumn(
        "before", F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("_group", "_start")
