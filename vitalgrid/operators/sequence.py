"""Exact positions, running sums and neighbours along a total order, at scale.

Window functions such as ``row_number``, ``ntile`` or a running ``sum`` over
an unpartitioned or coarsely partitioned window move every row of a group to
one task. Here the rows are range-partitioned on (group, order) instead, so a
large group is spread over many tasks, and each row's exact place is
recovered from a small table of per-partition segment sizes:

1. range-partition and sort on (group, order), tag each row with its
   partition id and a contiguous in-partition index, and materialise that;
2. summarise each (partition, group) segment: size, first index, sum and
   first/last values; there are at most partitions + groups segments;
3. prefix-sum the segments of each group in partition order (small table)
   and join the offsets back to the rows.

Positions are exact; the range boundaries only affect balance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalgrid.functions.ratios import floor_div
from vitalgrid.operators.materialize import join_lookup, store

_PID = "_seq_pid"
_MID = "_seq_mid"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_positions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    position: str = "position",
    group_size: str | None = None,
    running: Sequence[tuple[str, str]] = (),
    neighbors: Sequence[tuple[str, str, str]] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based ``position`` of each row within its ``by`` group along
    ``order`` (which must be a total order, e.g. ending in a unique key).

    ``group_size`` names an optional column with the group's row count.
    ``running`` holds (column, output) pairs: the sum of ``column`` over this
    and all earlier rows of the group, NULL while every value so far is NULL.
    ``neighbors`` holds (column, previous_output, next_output) triples: the
    value of ``column`` on the row just before and just after, NULL at the
    ends of the group. ``by`` columns must not be NULL."""
    by = list(by)
    keys = [F.col(b).asc() for b in by] + list(order)
    tagged = (
        df.repartitionByRange(_partitions(df, num_partitions), *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    tagged = store(tagged)

    seg_aggs = [F.count(F.lit(1)).alias("_seg_n"), F.min(_MID).alias("_seg_first")]
    for col, _ in running:
        seg_aggs.append(F.sum(col).alias(f"_seg_sum_{col}"))
    for col, _, _ in neighbors:
        seg_aggs.append(F.min_by(col, _MID).alias(f"_seg_head_{col}"))
        seg_aggs.append(F.max_by(col, _MID).alias(f"_seg_tail_{col}"))
    segments = tagged.groupBy(_PID, *by).agg(*seg_aggs)

    in_group = Window.partitionBy(*by).orderBy(_PID)
    earlier = in_group.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [
        *by,
        _PID,
        "_seg_first",
        "_seg_n",
        F.coalesce(F.sum("_seg_n").over(earlier), F.lit(0)).alias("_seg_before"),
    ]
    if group_size:
        offsets.append(F.sum("_seg_n").over(Window.partitionBy(*by)).alias(group_size))
    for col, _ in running:
        offsets.append(F.sum(f"_seg_sum_{col}").over(earlier).alias(f"_sum_before_{col}"))
    for col, _, _ in neighbors:
        offsets.append(F.lag(f"_seg_tail_{col}").over(in_group).alias(f"_prev_seg_{col}"))
        offsets.append(F.lead(f"_seg_head_{col}").over(in_group).alias(f"_next_seg_{col}"))
    offsets_df = segments.select(*offsets)

    out = join_lookup(tagged, offsets_df, [_PID, *by])
    out = out.withColumn(position, F.col("_seg_before") + (F.col(_MID) - F.col("_seg_first")) + 1)

    if running or neighbors:
        local = Window.partitionBy(_PID, *by).orderBy(_MID)
        upto = local.rowsBetween(Window.unboundedPreceding, 0)
        first_in_seg = F.col(_MID) == F.col("_seg_first")
        last_in_seg = F.col(_MID) == F.col("_seg_first") + F.col("_seg_n") - 1
        for col, name in running:
            here = F.sum(col).over(upto)
            before = F.col(f"_sum_before_{col}")
            out = out.withColumn(
                name,
                F.when(here.isNull() & before.isNull(), F.lit(None)).otherwise(
                    F.coalesce(here, F.lit(0)) + F.coalesce(before, F.lit(0))
                ),
            )
        for col, prev_name, next_name in neighbors:
            out = out.withColumn(
                prev_name, F.when(first_in_seg, F.col(f"_prev_seg_{col}")).otherwise(F.lag(col).over(local))
            )
            out = out.withColumn(
                next_name, F.when(last_in_seg, F.col(f"_next_seg_{col}")).otherwise(F.lead(col).over(local))
            )
    helper = [c for c in out.columns if c.startswith("_seq_") or c.startswith("_seg_")
              or c.startswith("_sum_before_") or c.startswith("_prev_seg_") or c.startswith("_next_seg_")]
    return out.drop(*helper)


def equal_count_buckets(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    out: str,
    num_partitions: int | None = None,
    times: str | None = None,
) -> DataFrame:
    """``NTILE(k)`` within ``by`` groups along ``order`` (a total order), exact
    and distributed: with n rows, q, r = divmod(n, k), the first r buckets
    hold q + 1 rows and the rest q; bucket 1 holds the first rows.

    With ``times``, a column of positive counts, each row stands for that many equal ones.
    It comes back once for every bucket that holds some of them, with their number there."""
    if times:
        return _counted_buckets(df, list(by), order, k, out, num_partitions, times)
    pos = ordered_positions(df, by, order, position="_bk_pos", group_size="_bk_n", num_partitions=num_partitions)
    i = F.col("_bk_pos") - 1
    n = F.col("_bk_n")
    kk = F.lit(k).cast("long")
    q = floor_div(n, kk)
    r = n - q * kk
    big = r * (q + 1)
    bucket = F.when(i < big, floor_div(i, q + 1) + 1).otherwise(r + floor_div(i - big, q) + 1)
    return pos.withColumn(out, bucket.cast("int")).drop("_bk_pos", "_bk_n")


def _counted_buckets(
    df: DataFrame, by: list[str], order: Sequence[Column], k: int, out: str, num_partitions: int | None, times: str
) -> DataFrame:
    """``equal_count_buckets`` of rows that each stand for ``times`` equal ones."""
    placed = ordered_positions(
        df, by, order, position="_bk_pos", running=[(times, "_bk_end")], num_partitions=num_partitions
    ).drop("_bk_pos")
    placed = join_lookup(placed, placed.groupBy(*by).agg(F.max("_bk_end").alias("_bk_n")), by)
    kk = F.lit(k).cast("long")
    q = floor_div(F.col("_bk_n"), kk)
    r = F.col("_bk_n") - q * kk

    def bucket(i: Column) -> Column:
        return F.when(i < r * (q + 1), floor_div(i, q + 1)).otherwise(r + floor_div(i - r * (q + 1), q))

    def start(b: Column) -> Column:
        return b * q + F.least(b, r)

    first = F.col("_bk_end") - F.col(times)
    spread = placed.withColumn("_bk", F.explode(F.sequence(bucket(first), bucket(F.col("_bk_end") - 1))))
    here = F.least("_bk_end", start(F.col("_bk") + 1)) - F.greatest(first, start(F.col("_bk")))
    return spread.select(
        *[here.alias(c) if c == times else F.col(c) for c in df.columns], (F.col("_bk") + 1).cast("int").alias(out)
    )
