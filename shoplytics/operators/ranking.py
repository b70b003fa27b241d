"""Deterministic ranking: top k per group, global positions, global ranks and running totals.

Ranks over a whole table never use an unpartitioned window, which would move
every row into one task. Instead the rows are range-partitioned on the full
ordering (so even a value shared by a third of the rows is split across tasks
by the tie-breaking columns), numbered inside each partition, and shifted by
the row counts of the partitions before it. Only one number per partition
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.sources.storage import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in its low 33 bits


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first `k` rows of each group under `order`, numbered 1..k in `rank_col`.

    `order` must end in columns that make it total within a group. The filter on a
    row number lets Spark insert a partial group limit before the shuffle, so a
    large group sends at most `k` rows per input partition.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) <= k)


def range_slices(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """`df` range-partitioned and sorted on `order`, written once to the shared
    checkpoint folder, with `_part` (the slice: a contiguous run of the order)
    and `_mono` (increasing with the order inside a slice)."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mono", F.monotonically_increasing_id())
    return cut_lineage(tagged.withColumn("_part", F.shiftright(F.col("_mono"), _LOCAL_BITS)))


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "position") -> DataFrame:
    """Number all rows 1..N in the total order `order` (a `long` column `pos_col`).

    `order` must be total (end in unique columns) for positions to be reproducible.
    The range-partitioned, numbered rows are written to the shared checkpoint
    folder once, so the per-partition counts and the final positions read the
    same numbering even if an executor is lost and a stage re-runs.
    """
    spark = df.sparkSession
    tagged = range_slices(df, order)
    counts = tagged.groupBy("_part").agg(F.count("*").alias("n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), running))
        running += int(row["n"])
    # One row per range partition: a table bounded by the partition count, safe to broadcast.
    offset_rows = spark.createDataFrame(offsets, "_part long, _offset long")
    local = F.col("_mono") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    return (
        tagged.join(F.broadcast(offset_rows), "_part")
        .withColumn(pos_col, F.col("_offset") + local + 1)
        .drop("_mono", "_part", "_offset")
    )


def row_number_within_groups(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """ROW_NUMBER() per group under the total order `order`, for groups of any size.

    Unlike a window, a group holding a third of the table is numbered by many
    tasks: rows are numbered once in (group, order) and each row's number is its
    position minus that of its group's first row, plus one.
    """
    full = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    positioned = global_positions(df, full, pos_col="_row_pos")
    if not group_cols:
        return positioned.withColumn(rank_col, F.col("_row_pos").cast("int")).drop("_row_pos")
    starts = positioned.groupBy(*[F.col(c).alias(f"_k_{c}") for c in group_cols]).agg(
        F.min("_row_pos").alias("_group_start")
    )
    numbered = _null_safe_join(positioned, starts, group_cols)
    rank = (F.col("_row_pos") - F.col("_group_start") + 1).cast("int")
    return numbered.withColumn(rank_col, rank).drop("_row_pos", "_group_start")


def running_total(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], value_col: str, total_col: str = "total"
) -> DataFrame:
    """The sum of `value_col` from the group's first row up to each row, for groups of any size.

    `order` must be total within a group. Rows are added up inside range slices; a group
    that began in an earlier slice starts from what it had reached there.
    """
    slices = range_slices(df, [*[F.col(c).asc_nulls_first() for c in group_cols], *order])
    keys = ["_part", *group_cols]
    inside = Window.partitionBy(*keys).orderBy("_mono").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = slices.groupBy(*keys).agg(F.sum(value_col).alias("_sum"))
    begun = sums.withColumn("_before", F.sum("_sum").over(earlier)).filter("_before is not null")
    # Only a slice's first group can have begun earlier: one row per slice, safe to broadcast.
    begun = F.broadcast(begun.select(*[F.col(c).alias(f"_k_{c}") for c in keys], "_before"))
    summed = _null_safe_join(slices.withColumn("_inside", F.sum(value_col).over(inside)), begun, keys, "left")
    total = F.coalesce("_inside", F.lit(0)) + F.coalesce("_before", F.lit(0))
    return summed.withColumn(total_col, total).drop("_part", "_mono", "_inside", "_before")


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal `cols`, NULL matching NULL; `right` carries them prefixed with `_k_`."""
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[f"_k_{c}"])
        cond = part if cond is None else cond & part
    return left.join(right, cond, how).drop(*[f"_k_{c}" for c in cols])


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tie_cols: Sequence[str],
    descending: bool = True,
    rank_col: str = "rank",
) -> DataFrame:
    """SQL RANK() per group (NULL is a group of its own): 1 + the rows of the group
    with a better value. Equal values share a rank and the next rank skips.

    Rows are numbered once in the order (group, value, ties), so each group and
    each (group, value) run occupies consecutive positions. The rank is the
    position of the run's first row minus that of the group's first row, plus
    one; both minima are aggregates, so a huge group or value never lands in a
    single task.
    """
    value = F.col(value_col)
    order = [F.col(c).asc_nulls_first() for c in group_cols]
    order.append(value.desc() if descending else value.asc())
    order.extend(F.col(c).asc_nulls_first() for c in tie_cols)
    positioned = global_positions(df, order, pos_col="_pos")
    runs = positioned.groupBy(
        *[F.col(c).alias(f"_k_{c}") for c in [*group_cols, value_col]]
    ).agg(F.min("_pos").alias("_run_start"))
    ranked = _null_safe_join(positioned, runs, [*group_cols, value_col])
    if group_cols:
        starts = positioned.groupBy(*[F.col(c).alias(f"_k_{c}") for c in group_cols]).agg(
            F.min("_pos").alias("_group_start")
        )
        ranked = _null_safe_join(ranked, starts, group_cols)
    else:
        ranked = ranked.withColumn("_group_start", F.lit(1))
    rank = (F.col("_run_start") - F.col("_group_start") + 1).cast("int")
    return ranked.withColumn(rank_col, rank).drop("_pos", "_run_start", "_group_start")


def global_rank(
    df: DataFrame,
    value_col: str,
    tie_cols: Sequence[str],
    descending: bool = True,
    rank_col: str = "rank",
) -> DataFrame:
    """SQL RANK() over the whole table: 1 + the number of rows with a better value."""
    return rank_within_groups(df, [], value_col, tie_cols, descending, rank_col)
