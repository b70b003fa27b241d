"""Pairs of items that share a group (a basket, a buyer, a token), with hot
groups split across tasks.

A plain self-join on the group key sends a whole group to one task, and the
task emits all of its pairs. Here each group is cut into chunks of at most
`chunk_rows` items: the left side of the join is keyed by (group, chunk) and the
right side is replicated once per chunk of its group, so a group of n items is
handled by ceil(n / chunk_rows) tasks, each producing at most chunk_rows × n
pairs. Groups of at most `chunk_rows` items have a single chunk and join exactly as
a plain self-join would.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.sources.storage import cut_lineage

CHUNK_ROWS = 256


def pairs_within_groups(
    items: DataFrame,
    group_col: str,
    item_col: str,
    left: str = "a",
    right: str = "b",
    chunk_rows: int = CHUNK_ROWS,
    extra_cols: tuple[str, ...] = (),
) -> DataFrame:
    """All (group, a, b) with a < b for distinct items a, b of the same group.

    `items` must hold each (group, item) once; rows with a NULL group or item
    are ignored. `extra_cols` are carried along on both sides, suffixed with
    `_a` and `_b`.
    """
    tagged = chunked_groups(items, group_col, item_col, chunk_rows)
    return pairs_of_chunks(tagged, group_col, item_col, left, right, extra_cols)


def chunked_groups(items: DataFrame, group_col: str, item_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The items of groups of two or more with the number of chunks of their group, written once for both sides of the join."""
    rows = items.filter(F.col(group_col).isNotNull() & F.col(item_col).isNotNull())
    sizes = rows.groupBy(group_col).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
    tagged = rows.join(sizes, group_col).withColumn(
        "_chunks", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(chunk_rows))).cast("int")
    )
    return cut_lineage(tagged, "chunked-groups")


def pairs_of_chunks(
    tagged: DataFrame,
    group_col: str,
    item_col: str,
    left: str = "a",
    right: str = "b",
    extra_cols: tuple[str, ...] = (),
) -> DataFrame:
    """The pairs of `pairs_within_groups`, from the items that `chunked_groups` wrote."""
    lhs = tagged.select(
        group_col,
        F.col(item_col).alias(left),
        *[F.col(c).alias(f"{c}_a") for c in extra_cols],
        F.pmod(F.xxhash64(F.col(item_col)), F.col("_chunks")).cast("int").alias("_chunk"),
    )
    rhs = tagged.select(
        group_col,
        F.col(item_col).alias(right),
        *[F.col(c).alias(f"{c}_b") for c in extra_cols],
        F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_chunk"),
    )
    joined = lhs.join(rhs, [group_col, "_chunk"]).filter(F.col(left) < F.col(right))
    return joined.drop("_chunk")


# Output rows a single task of a spread join should produce.
SPREAD_TARGET_ROWS = 2_000_000
# Tasks beyond which a spread join makes more rows in each instead.
SPREAD_MOST_TASKS = 2_000
# Blocks that such a task takes on average; several small ones even out what hashing deals to it.
BLOCKS_PER_TASK = 8


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    spread_col: str,
    target_rows: int = SPREAD_TARGET_ROWS,
) -> DataFrame:
    """Inner equi-join on `keys` whose output per key is split over several tasks.

    For a key with l left rows and r right rows the join emits l × r rows. They are
    cut into blocks of about as many left rows (dealt by a hash of `spread_col`) as
    right rows (by a hash of the row), so that a row is copied once for each block
    it meets and few copies are sent for each row of the output. The blocks are
    dealt to as many tasks as the whole output needs at `target_rows` each, however
    lopsided the keys and whatever the session's number of shuffle partitions.
    NULL keys never match.

    Within a block all left rows of one right row follow each other, which keeps
    the columns of the right side small when the result is written.
    """
    lk = cut_lineage(left.dropna(subset=keys))
    rk = cut_lineage(right.dropna(subset=keys))
    # Written, so that its size is known when the joins with it are planned: a short
    # list of keys is sent to the rows instead of shuffling the rows by key.
    sizes = cut_lineage(
        lk.groupBy(*keys).agg(F.count("*").alias("_l")).join(rk.groupBy(*keys).agg(F.count("*").alias("_r")), keys)
    )
    total = sizes.agg(F.sum(F.col("_l") * F.col("_r"))).first()[0] or 0
    target_rows = max(target_rows, total // SPREAD_MOST_TASKS)
    tasks = max(1, math.ceil(total / target_rows))
    block = target_rows / BLOCKS_PER_TASK
    right_rows = F.greatest(F.lit(math.sqrt(block)), F.lit(block) / F.col("_l"))
    cuts = sizes.withColumn("_rights", F.ceil(F.col("_r") / right_rows).cast("int")).withColumn(
        "_lefts", F.least("_l", F.ceil(F.col("_l") * F.col("_r") / F.col("_rights") / block)).cast("int")
    )
    cuts = cuts.drop("_l", "_r")
    lhs = (
        lk.join(cuts, keys)
        .withColumn("_a", F.pmod(F.xxhash64(spread_col), "_lefts").cast("int"))
        .withColumn("_b", F.explode(F.sequence(F.lit(0), F.col("_rights") - 1)))
    )
    rhs = (
        rk.join(cuts, keys)
        .withColumn("_b", F.pmod(F.xxhash64(*rk.columns), "_rights").cast("int"))
        .withColumn("_a", F.explode(F.sequence(F.lit(0), F.col("_lefts") - 1)))
    )
    on = [*keys, "_a", "_b"]
    lhs, rhs = (side.drop("_lefts", "_rights").repartition(tasks, *on) for side in (lhs, rhs))
    return rhs.hint("merge").join(lhs, on).drop("_a", "_b")
