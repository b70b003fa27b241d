"""Exact top-k search by inner product with a ball tree for each shard.

Vectors are dealt to regions by the nearest of a bounded number of centres, and a
region to shards of a bounded size; every shard builds a tree of balls over its own.
For a query q no vector in a ball of centre c and radius r scores above q·c + |q| r,
so nodes are visited in the order of that bound until it falls below the current
k-th score. A query is first answered in one shard of its own region. The k-th score
it finds there goes with it to the other regions, and only to those whose bound
reaches it; there it prunes from the start.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.sources.storage import cut_lineage

SHARD_ROWS = 1 << 14
LEAF_ROWS = 256
# Bounds of what every task is sent: regions, and numbers in all their centres.
MOST_CENTRES = 1 << 12
MOST_CENTRE_NUMBERS = 1 << 21
SCALE = 1024
_LOWEST = -(1 << 63)


@dataclass
class Ball:
    """A node: the rows `first` to `last` of the ordered vectors, within `radius` of `centre`."""

    centre: np.ndarray
    radius: float
    first: int
    last: int
    children: tuple[Ball, ...] = ()


def _leading(found: list[tuple[int, int]], k: int) -> tuple[list[tuple[int, int]], float]:
    """The best (score, -id) pairs up to the (k+1)th different id, k at most of each, and its score.

    Whichever id asks, its k best matches are among them. With fewer ids the score is minus infinity.
    """
    times: dict[int, int] = {}
    kept = []
    for score, vec in sorted(found, reverse=True):
        times[vec] = times.get(vec, 0) + 1
        if times[vec] <= k:
            kept.append((score, vec))
        if len(times) > k:
            return kept, score
    return kept, -math.inf


def _highest(query: np.ndarray, centre: np.ndarray, radius: np.ndarray | float) -> np.ndarray:
    """No vector within `radius` of `centre` scores above this, rounding included."""
    length = np.linalg.norm(query)
    slack = 1e-9 * length * (np.linalg.norm(centre, axis=-1) + radius) + 1
    high = query @ centre.T + length * radius + slack
    return np.where(np.isnan(high), np.inf, high)


class BallTree:
    """A tree over vectors of whole numbers, held as floating point, with their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.k = k
        self.order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids, vectors
        self.largest = float(np.abs(vectors).max(initial=0))
        self.root = self._grow(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _grow(self, first: int, last: int) -> Ball:
        rows = self.vectors[self.order[first:last]]
        centre = rows.mean(axis=0)
        away = np.linalg.norm(rows - centre, axis=1)
        ball = Ball(centre, float(away.max(initial=0)), first, last)
        if last - first > LEAF_ROWS and ball.radius > 0:
            one = rows[away.argmax()]
            other = rows[np.linalg.norm(rows - one, axis=1).argmax()]
            along = np.argsort(rows @ (other - one), kind="stable")
            self.order[first:last] = self.order[first:last][along]
            half = (first + last) // 2
            ball.children = (self._grow(first, half), self._grow(half, last))
        elif ball.radius == 0:
            # Of equal vectors those past the (k+1)th id are never among the best.
            self.order[first:last] = self.order[first:last][np.argsort(self.ids[self.order[first:last]])]
            starts = np.unique(self.ids[self.order[first:last]], return_index=True)[1]
            ball.last = first + int(starts[self.k]) + 1 if len(starts) > self.k else last
        return ball

    def _scores(self, ball: Ball, query: np.ndarray) -> np.ndarray:
        """Exact scores of a ball's vectors; Python's integers where floating point would round."""
        rows = self.vectors[ball.first : ball.last]
        if self.largest * float(np.abs(query).max(initial=0)) * len(query) < 2**52:
            return (rows @ query).astype(np.int64)
        whole = [int(x) for x in query.tolist()]
        scores = np.empty(len(rows), object)
        scores[:] = [sum(int(a) * b for a, b in zip(row, whole, strict=True)) for row in rows.tolist()]
        return scores

    def search(self, query: np.ndarray, least: float) -> list[tuple[int, int]]:
        """The leading (score, -id) pairs, none below `least`."""
        best: list[tuple[int, int]] = []
        agenda = [(-math.inf, 0, self.root)]
        serial = 0
        while agenda and -agenda[0][0] >= least:
            ball = heapq.heappop(agenda)[2]
            for child in ball.children:
                serial += 1
                heapq.heappush(agenda, (-float(_highest(query, child.centre, child.radius)), serial, child))
            if not ball.children:
                scores = self._scores(ball, query)
                fit = np.flatnonzero(scores >= least)
                if len(fit):
                    found = zip(scores[fit].tolist(), (-self.ids[ball.first + fit]).tolist(), strict=True)
                    best, reached = _leading([*best, *found], self.k)
                    least = max(least, reached)
        return best


class Regions:
    """Regions of space around centres, for each length of vectors.

    A length that has no centre is one region around zero, numbered below zero.
    """

    def __init__(self, sample: list[list[float]]):
        self.centres, first = {}, 0
        for size in sorted({len(v) for v in sample if v}):
            different = np.unique(np.array([v for v in sample if len(v) == size]), axis=0)
            self.centres[size] = np.arange(first, first + len(different)), different
            first += len(different)

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and centres of the regions for vectors of one length."""
        return self.centres.get(size, (np.array([-1 - size]), np.zeros((1, size))))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's region and its distance from the centre."""
        numbers, centres = self.of(vectors.shape[1])
        half = (centres**2).sum(axis=1) / 2
        blocks = [vectors[i : i + 1024] for i in range(0, len(vectors), 1024)]
        near = np.concatenate([(half - rows @ centres.T).argmin(axis=1) for rows in blocks])
        return numbers[near], np.linalg.norm(vectors - centres[near], axis=1)


def _matrix(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of a table, by the vectors' length."""
    lists = table.column("vector").combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    flat, offsets = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    sizes = np.diff(offsets)
    out = {}
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        out[size] = rows, flat[offsets[rows][:, None] + np.arange(size)].reshape(len(rows), size)
    return out


def _matches(found: list[tuple[str, int, int]]) -> pa.Table:
    key, vec, score = zip(*found, strict=True) if found else ((), (), ())
    columns = {"key": pa.array(key, pa.string()), "vec": pa.array(vec, pa.int64()), "score": pa.array(score, pa.int64())}
    return pa.table(columns)


def scaled_vectors(table: DataFrame, is_query: Column, id_col: str, vector_col: str) -> DataFrame:
    """`id`, `vector` and `asks`: each component x is floor(1024 x), held as a double.

    Left out are null vectors and those with a null or non-finite component.
    """

    def whole(v: Column) -> Column:
        scaled = v.cast("double") * SCALE  # from 2^53 on every double is a whole number
        return F.when(F.abs(scaled) < float(1 << 53), F.floor(scaled).cast("double")).otherwise(scaled)

    x = F.transform(F.col(vector_col), whole)
    usable = F.forall(
        F.col(vector_col), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf"))
    )
    return table.filter(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), x.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )


def _dealt(vectors: DataFrame) -> tuple[Regions, DataFrame]:
    """Regions for the vectors, and the vectors with their `region` and their distance `away` from its centre, written once."""
    n, size = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    centres = min(n // SHARD_ROWS, MOST_CENTRES, MOST_CENTRE_NUMBERS // max(1, size or 1))
    drawn = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(max(1, n))) < centres
    sample = vectors.filter(drawn).select("vector").limit(centres).collect() if centres > 1 else []
    regions = Regions([row.vector for row in sample])

    def deal(batches):
        for batch in batches:
            region, away = np.empty(len(batch), np.int32), np.empty(len(batch))
            for rows, block in _matrix(pa.Table.from_batches([batch])).values():
                region[rows], away[rows] = regions.nearest(block)
            yield batch.append_column("region", pa.array(region)).append_column("away", pa.array(away))

    fields = "id long, vector array<double>, asks boolean, region int, away double"
    return regions, cut_lineage(vectors.mapInArrow(deal, fields), "dealt-vectors")


def top_inner_products(
    table: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each row of `table` that `is_query` selects, the k other rows with the highest inner product.

    Returns `query_id`, `rank` (from 1), `id_col` and `score`; ties go to the
    smaller id. Only vectors of one length are compared. Rows that share the
    query's id are not its candidates; repeated rows of another id each count.
    A repeated query is asked once, and an id with several vectors gets the best
    matches of them all. An empty table gives an empty result, and other columns are
    not read, whatever their names. A score that doesn't fit a 64-bit integer raises an error.
    """
    spark = table.sparkSession
    regions, dealt = _dealt(scaled_vectors(table, is_query, id_col, vector_col))
    # One row for each region, so as many as there are centres and lengths of vectors.
    spans = dealt.groupBy("region").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()
    radius, pieces = {r.region: r.radius for r in spans}, {r.region: -(-r.n // SHARD_ROWS) for r in spans}

    def small(column: str, values: dict[int, int]) -> DataFrame:
        return F.broadcast(spark.createDataFrame([*values.items()], f"region int, {column} int"))

    held = dealt.select("id", "vector", "region").join(small("pieces", pieces), "region")
    held = held.withColumn("piece", F.pmod(F.xxhash64("id"), "pieces").cast("int")).drop("pieces")
    # Equal vectors ask together, whatever their ids.
    asking = dealt.filter("asks").select("id", "vector", "region", F.sha2(F.col("vector").cast("string"), 256).alias("key"))
    asked = asking.groupBy("key").agg(F.first("vector").alias("vector"), F.first("region").alias("region"))
    asked = asked.join(small("pieces", pieces), "region")
    asked = asked.withColumn("piece", F.pmod(F.xxhash64("key"), "pieces").cast("int")).drop("pieces")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        asked_by, held_by = _matrix(asked), _matrix(held)
        least = [-math.inf if x == _LOWEST else x for x in asked.column("least").to_pylist()]
        keys, ids = asked.column("key").to_pylist(), held.column("id").to_numpy()
        found = []
        for size in asked_by.keys() & held_by.keys():
            rows, vectors = held_by[size]
            tree = BallTree(ids[rows], vectors, k)
            for row, query in zip(*asked_by[size], strict=True):
                found += [(keys[row], -i, score) for score, i in tree.search(query, least[row])]
        return _matches(found)

    def reach(batches):
        """The regions that may hold one of a query's best, but for a home that it has seen whole."""
        for batch in batches:
            reached: list[list[int]] = [[]] * len(batch)
            home, least = batch.column("region").to_pylist(), batch.column("least").to_numpy()
            for rows, vectors in _matrix(pa.Table.from_batches([batch])).values():
                numbers, centres = regions.of(vectors.shape[1])
                full = np.array([r in radius for r in numbers.tolist()])
                numbers, centres = numbers[full], centres[full]
                radii = np.array([radius[r] for r in numbers.tolist()])
                for row, vector in zip(rows.tolist(), vectors, strict=True):
                    near = numbers[_highest(vector, centres, radii) >= least[row]].tolist()
                    reached[row] = [r for r in near if r != home[row] or pieces[r] > 1]
            yield batch.append_column("reached", pa.array(reached, pa.list_(pa.int32())))

    def lead(rows: pa.Table) -> pa.Table:
        pairs = zip(rows.column("score").to_pylist(), (-i for i in rows.column("vec").to_pylist()), strict=True)
        key = rows.column("key")[0].as_py()
        return _matches([(key, -i, score) for score, i in _leading([*pairs], k)[0]])

    matches = "key string, vec long, score long"
    at_home = asked.withColumn("least", F.lit(_LOWEST)).groupBy("region", "piece")
    first = cut_lineage(at_home.cogroup(held.groupBy("region", "piece")).applyInArrow(search, matches), "first-scores")
    known = first.groupBy("key").agg(F.size(F.collect_set("vec")).alias("n"), F.min("score").alias("reached"))
    least = F.when(F.col("n") > k, F.col("reached")).otherwise(F.lit(_LOWEST))
    pending = asked.join(known, "key", "left").select("key", "vector", "region", "piece", least.alias("least"))
    fields = "key string, vector array<double>, region int, piece int, least long, reached array<int>"
    routed = cut_lineage(pending.mapInArrow(reach, fields), "routed-queries")
    # Each task meets one shard with one block of the queries that reach it, both bounded.
    visits = routed.select(F.explode("reached").alias("region")).groupBy("region").count().collect()
    blocks = small("blocks", {r.region: -(-r["count"] // SHARD_ROWS) for r in visits})
    there = ["region", "piece", "block"]
    elsewhere = (
        routed.withColumnsRenamed({"region": "home", "piece": "home_piece"})
        .withColumn("region", F.explode("reached"))
        .join(small("pieces", pieces), "region")
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .filter((F.col("region") != F.col("home")) | (F.col("piece") != F.col("home_piece")))
        .join(blocks, "region")
        .select("key", "vector", "least", "region", "piece", F.pmod(F.xxhash64("key", F.lit(1)), "blocks").alias("block"))
    )
    copied = held.join(blocks, "region").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    elsewhere = elsewhere.withColumn("block", F.col("block").cast("int"))
    rest = elsewhere.groupBy(*there).cogroup(copied.drop("blocks").groupBy(*there)).applyInArrow(search, matches)
    leading = first.unionByName(rest).groupBy("key").applyInArrow(lead, matches)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec")
    return (
        asking.select(F.col("id").alias("query_id"), "key")
        .distinct()
        .join(leading, "key")
        .filter(F.col("vec") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("vec").alias(id_col), "score")
    )
