"""Ranks the members of a linked list that is too long for one machine.

Members are dealt into blocks of neighbouring numbers. Each block follows the links
within it by pointer jumping, so only members reached from another block remain. They
form a shorter list, which is ranked by pointer jumping over joins, and every member
then adds its distance to the end of its run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.sources.storage import cut_lineage, drop_cut

#: Members whose numbers differ only below this bound are followed together.
BLOCK = 1 << 15


def _follow_block(table: pa.Table) -> pa.Table:
    """For each member of a block, the last one it reaches within the block and the steps to there."""
    table = table.sort_by("member")
    member, after = table.column("member").to_numpy(), table.column("next").fill_null(-1).to_numpy()
    at = np.minimum(np.searchsorted(member, after), len(member) - 1)
    inside = member[at] == after
    reach, steps = np.where(inside, at, np.arange(len(member))), inside.astype(np.int64)
    while True:
        further = steps[reach]
        if not further.any():
            break
        steps, reach = steps + further, reach[reach]
    leaves = np.where(inside | (after < 0), None, after)
    return pa.table(
        {"member": member, "last": member[reach], "steps": steps, "leaves_to": pa.array(leaves, pa.int64())}
    )


def distances_to_end(links: DataFrame, block: int = BLOCK) -> DataFrame:
    """How many links lead from each member to the list's end.

    `links` holds each `member` once with its `next` (longs from 0; null for the last).
    """
    followed = cut_lineage(
        links.select("member", "next", F.floor(F.col("member") / block).alias("block"))
        .groupBy("block")
        .applyInArrow(_follow_block, "member long, last long, steps long, leaves_to long"),
        "followed",
    )
    # Where each run of a block ends, and what follows it in another block.
    exits = followed.filter("steps = 0").select(F.col("member").alias("last"), "leaves_to")
    entered = exits.select(F.col("leaves_to").alias("member")).dropna()
    runs = followed.drop("leaves_to").join(entered, "member", "left_semi").join(exits, "last")
    jumps = cut_lineage(
        runs.select("member", F.col("leaves_to").alias("next"), (F.col("steps") + F.col("leaves_to").isNotNull().cast("long")).alias("far")),
        "jumps",
    )
    while not jumps.filter("next is not null").isEmpty():
        onward = jumps.select(F.col("member").alias("next"), F.col("next").alias("_next"), F.col("far").alias("_far"))
        doubled = jumps.join(onward, "next", "left").select(
            "member", F.col("_next").alias("next"), (F.col("far") + F.coalesce("_far", F.lit(0))).alias("far")
        )
        before, jumps = jumps, cut_lineage(doubled, "jumps")
        drop_cut(before)
    rest = exits.join(jumps.select(F.col("member").alias("leaves_to"), "far"), "leaves_to", "left").select(
        "last", F.coalesce(F.col("far") + 1, F.lit(0)).alias("_rest")
    )
    return followed.join(rest, "last").select("member", (F.col("steps") + F.col("_rest")).alias("distance"))
