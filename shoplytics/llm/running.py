"""Running totals over a total order, whatever the sizes of its groups.

Rows are dealt into slices of the order, each slice is folded by itself, and what the
rows before it add up to is carried in. One row for each slice reaches the driver, and
a group that holds a third of all rows is shared by as many slices as it fills.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import add, xor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.sources.storage import cut_lineage

FOLDS = {"sum": (F.sum, add), "xor": (F.bit_xor, xor)}


def in_slices(rows: DataFrame, deal: Sequence[Column | str], sort: Sequence[Column | str], keep: Sequence[str]) -> DataFrame:
    """The `keep` columns of `rows`, dealt by ranges of `deal`, sorted by `sort` and written once.

    `_at` rises in the order, and `_slice` is the same for a run of neighbouring rows.
    Rows equal in `deal` stay in one slice, so `sort` may add columns to it.
    """
    ordered = rows.repartitionByRange(*deal).sortWithinPartitions(*sort)
    numbered = ordered.select(*keep, F.monotonically_increasing_id().alias("_at"))
    return cut_lineage(numbered.withColumn("_slice", F.shiftright("_at", 33)), "slices")


def running_totals(sliced: DataFrame, values: dict[str, str], fold: str = "sum", group: str | None = None) -> DataFrame:
    """Add a running total of each long column in `values` under its new name, this row included.

    `sliced` comes from `in_slices`; with `group`, the first column of its order, totals
    start anew in each group. `fold` is `sum` or `xor`.
    """
    total, combine = FOLDS[fold]
    own = F.lit(0) if group is None else F.col(group)
    here = Window.partitionBy("_slice", *([group] if group else [])).orderBy("_at")
    names = list(values.values())
    folded = sliced.withColumns({new: total(old).over(here) for old, new in values.items()})
    tails = folded.groupBy("_slice").agg(F.max_by(F.struct(own.alias("group"), *names), "_at").alias("tail")).collect()
    carried, last = [], (None, *[0] * len(names))
    for row in sorted(tails, key=lambda r: r["_slice"]):
        carried.append((row["_slice"], *last))
        tail = tuple(row["tail"])
        if tail[0] == last[0]:  # the slice lies within the group that came in
            tail = (tail[0], *map(combine, last[1:], tail[1:]))
        last = tail
    fields = ", ".join(["_slice long", "_group long", *[f"_c{i} long" for i in range(len(names))]])
    carry = sliced.sparkSession.createDataFrame(carried, fields)
    goes_on = F.col("_group").eqNullSafe(own)
    merged = {
        n: F.when(goes_on, F.col(n) + F.col(f"_c{i}") if fold == "sum" else F.col(n).bitwiseXOR(F.col(f"_c{i}"))).otherwise(F.col(n))
        for i, n in enumerate(names)
    }
    # One row for each slice.
    return folded.join(F.broadcast(carry), "_slice").withColumns(merged).drop(*carry.columns, "_at")
