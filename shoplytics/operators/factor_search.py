"""The best items for many users, by the product of their learned factors and popularity.

Users whose factors point about the same way form a group. The smallest and largest
factors in it bound every score that its users can give an item, so an item that can't
be among anybody's best is left out for the whole group at once, and users are scored
only against the few items left. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.sources.storage import cut_lineage

#: Directions that users are dealt to at most, and users that are scored together.
DIRECTIONS, BLOCK_USERS = 1024, 2048
_SCORES_AT_ONCE = 1 << 20


def best_items(
    users: DataFrame, items: DataFrame, weights: Sequence[float], top_n: int, directions: int = DIRECTIONS
) -> DataFrame:
    """Each user's `top_n` unowned items for each weight: (_u, _weight, _items, _scores), best first.

    `users` holds `_u`, factors `_uf` without negative ones and the owned items `_own`;
    `items` holds `_i`, `_vf` and the popularity `_p`. An item scores its product with the
    user's factors, divided by the user's highest product, plus weight times popularity;
    equal scores go to the smaller `_i`. `_weight` is the place in `weights`.
    """
    items = cut_lineage(items.select("_i", "_vf", "_p"), "item-factors")
    users, groups = _grouped_users(users, top_n, directions)
    search = _GroupBounds(groups, weights)
    highest = items.mapInPandas(search.highest, "_at int, _lo double, _hi double").groupBy("_at")
    search.set_highest(highest.agg(F.max("_lo"), F.max("_hi")).collect())
    floors = items.mapInPandas(search.lower_bounds, "_at int, _weight int, _nth int, _best array<double>")
    best = F.sort_array(F.flatten(F.collect_list("_best")), asc=False)
    floors = floors.groupBy("_at", "_weight", "_nth").agg(best.alias("_best"))
    search.set_floors(floors.select("_at", "_weight", F.get("_best", F.col("_nth") - 1)).collect())
    found = items.mapInPandas(
        search.candidates, "_group int, _blocks int, _is array<int>, _vs array<float>, _ps array<double>"
    )
    found = found.withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).drop("_blocks")

    def score(people: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return _score_block(people, found, weights, top_n)[["_u", "_weight", "_items", "_scores"]]

    keys = ["_group", "_block"]
    return users.groupBy(*keys).cogroup(found.groupBy(*keys)).applyInPandas(
        score, "_u int, _weight int, _items array<int>, _scores array<double>"
    )


def _grouped_users(users: DataFrame, top_n: int, directions: int) -> tuple[DataFrame, list]:
    """Users with `_group` and `_block`, and for each group its size, list length and factor bounds."""
    length = F.sqrt(F.aggregate("_uf", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.transform("_uf", lambda x: F.when(length > 0, x / length).otherwise(F.lit(0.0)))
    users = cut_lineage(users.select("_u", "_uf", "_own", unit.alias("_unit")), "user-factors")
    directions = min(directions, max(1, users.count() // 64))
    picked = users.select("_unit").orderBy(F.xxhash64("_u"), "_u").limit(directions).collect()
    if not picked:
        return users.select("_u", "_uf", "_own", F.lit(0).alias("_group"), F.lit(0).alias("_block")), []
    centres = np.array([r[0] for r in picked])

    @F.pandas_udf("int")
    def nearest(unit: pd.Series) -> pd.Series:
        rows = np.stack(unit.to_numpy())
        return pd.Series(np.where(rows.any(axis=1), (rows @ centres.T).argmax(axis=1), len(centres)))

    # A user's best are among the first top_n plus as many as they own, rounded up to a power of two.
    level = F.ceil(F.log2(F.lit(top_n) + F.size(F.coalesce("_own", F.array().cast("array<int>"))))).cast("int")
    users = cut_lineage(users.withColumn("_group", nearest("_unit") * 64 + level), "user-groups")
    rank = centres.shape[1]
    bounds = [F.array(*[f(F.col("_unit")[k]) for k in range(rank)]) for f in (F.min, F.max)]
    blocks = F.ceil(F.count("*") / F.lit(BLOCK_USERS)).cast("int").alias("_blocks")
    groups = cut_lineage(users.groupBy("_group").agg(blocks, *[b.alias(n) for b, n in zip(bounds, ("_lo", "_hi"))]))
    dealt = users.drop("_unit").join(F.broadcast(groups.select("_group", "_blocks")), "_group")
    block = F.pmod(F.xxhash64("_u"), "_blocks").cast("int").alias("_block")
    return dealt.select("_u", "_uf", "_own", "_group", block), groups.collect()


class _GroupBounds:
    """What the users of each group can give an item at least and at most, for users of length one."""

    def __init__(self, groups: list, weights: Sequence[float]):
        groups = sorted(groups, key=lambda g: (g["_group"] % 64, g["_group"]))
        self.ids = np.array([g["_group"] for g in groups], dtype=np.int64)
        self.blocks = [g["_blocks"] for g in groups]
        self.lo = np.array([g["_lo"] for g in groups])
        self.hi = np.array([g["_hi"] for g in groups])
        self.weights = list(weights)
        self.top = np.ones((2, len(groups)))
        self.floors = np.full((len(self.weights), len(groups)), -np.inf)
        # Groups of one list length, at most 64 at a time.
        levels = self.ids % 64
        self.parts = [
            part for level in np.unique(levels)
            for part in np.split(np.flatnonzero(levels == level), range(64, (levels == level).sum(), 64))
        ]

    def set_highest(self, rows: list) -> None:
        for at, lo, hi in rows:
            # Users without any factor are ranked by popularity alone.
            self.top[:, at] = (lo, hi) if hi > 0 else (1.0, 1.0)

    def set_floors(self, rows: list) -> None:
        for at, weight, floor in rows:
            if floor is not None:
                self.floors[weight, at] = floor - 1e-5 * abs(floor)

    def highest(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.zeros((2, len(self.ids)))
        for batch in batches:
            factors = np.stack(batch["_vf"].to_numpy()).astype(float)
            for part in self.parts:
                for side, bound in enumerate((self.lo, self.hi)):
                    best[side, part] = np.maximum(best[side, part], (bound[part] @ factors.T).max(axis=1))
        yield pd.DataFrame({"_at": np.arange(len(self.ids)), "_lo": best[0], "_hi": best[1]})

    def lower_bounds(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The highest lower bounds of each group and weight, as many as its list is long."""
        best: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            factors, popular = np.stack(batch["_vf"].to_numpy()).astype(float), batch["_p"].to_numpy()
            for n, part in enumerate(self.parts):
                nth, products = 1 << int(self.ids[part[0]] % 64), self.lo[part] @ factors.T
                for w, weight in enumerate(self.weights):
                    least = products + weight * self.top[0, part][:, None] * popular
                    least = np.hstack([best[n, w], least]) if (n, w) in best else least
                    best[n, w] = -np.partition(-least, nth - 1, axis=1)[:, :nth] if least.shape[1] > nth else least
        for (n, w), rows in best.items():
            part = self.parts[n]
            nth = 1 << int(self.ids[part[0]] % 64)
            yield pd.DataFrame({"_at": part, "_weight": w, "_nth": nth, "_best": list(rows)})

    def candidates(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each group the items that may be among the best of one of its users, or their highest product."""
        for batch in batches:
            ids, popular = batch["_i"].to_numpy(), batch["_p"].to_numpy()
            factors = np.stack(batch["_vf"].to_numpy())
            for part in self.parts:
                products = self.hi[part] @ factors.T.astype(float)
                keep = products >= self.top[0, part][:, None] * (1 - 1e-5)
                for w, weight in enumerate(self.weights):
                    most = products + weight * self.top[1, part][:, None] * popular
                    keep |= most >= self.floors[w, part][:, None]
                rows = [(g, np.flatnonzero(k)) for g, k in zip(part, keep) if k.any()]
                yield pd.DataFrame(
                    [(self.ids[g], self.blocks[g], ids[at], factors[at].ravel(), popular[at]) for g, at in rows],
                    columns=["_group", "_blocks", "_is", "_vs", "_ps"],
                )


def _score_block(people: pd.DataFrame, found: pd.DataFrame, weights: Sequence[float], top_n: int) -> pd.DataFrame:
    out = []
    if len(people) and len(found):
        ids = np.concatenate(found["_is"].to_numpy())
        order = np.argsort(ids)
        ids, popular = ids[order], np.concatenate(found["_ps"].to_numpy())[order]
        factors = np.concatenate(found["_vs"].to_numpy()).reshape(len(ids), -1)[order]
        step = max(1, _SCORES_AT_ONCE // len(ids))
        for start in range(0, len(people), step):
            some = people.iloc[start : start + step]
            mine = np.stack(some["_uf"].to_numpy())
            products = np.zeros((len(some), len(ids)))
            for k in range(mine.shape[1]):
                products += mine[:, k, None] * factors[:, k]
            highest = products.max(axis=1, keepdims=True)
            products /= np.where(highest > 0, highest, 1.0)
            owned = np.zeros(products.shape, dtype=bool)
            for row, own in enumerate(some["_own"]):
                if own is not None and len(own):
                    at = np.searchsorted(ids, own)
                    at = at[at < len(ids)]
                    owned[row, at[np.isin(ids[at], own)]] = True
            for w, weight in enumerate(weights):
                scores = np.where(owned, -np.inf, products + weight * popular)
                out.append(_first(some["_u"].to_numpy(), scores, ids, top_n).assign(_weight=w))
    return pd.concat(out) if out else pd.DataFrame(columns=["_u", "_weight", "_items", "_scores"])


def _first(users: np.ndarray, scores: np.ndarray, ids: np.ndarray, top_n: int) -> pd.DataFrame:
    """Each row's `top_n` highest scores with their ids, which ascend; equal scores keep that order."""
    floor = np.partition(scores, -top_n, axis=1)[:, -top_n, None] if scores.shape[1] > top_n else -np.inf
    row, at = np.nonzero((scores >= floor) & (scores > -np.inf))
    found = scores[row, at]
    order = np.lexsort((at, -found, row))
    row, at, found = row[order], at[order], found[order]
    starts = np.searchsorted(row, np.arange(len(users) + 1))
    places = [slice(a, min(a + top_n, b)) for a, b in zip(starts[:-1], starts[1:])]
    return pd.DataFrame({"_u": users, "_items": [ids[at[p]] for p in places], "_scores": [found[p] for p in places]})
