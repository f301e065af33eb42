"""Approximate nearest neighbours by stable projections and a kd-tree.

Every vector is projected onto a few random Gaussian directions.  For two
vectors at distance d, the squared distance of their projections is d squared
times a chi-square variable, so the projections can be searched in order of
distance and the search stops once nearer vectors are too unlikely to follow.

The largest inner product becomes the smallest distance when each vector gets
one more coordinate that brings all of them to the same length.

The upper part of the kd-tree is fitted on a bounded sample and deals all
vectors out to cells; a query first searches its own cell, and then those that
the stopping test at its distance so far cannot rule out.  Each task builds the
lower part of the tree over the vectors of its cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.frames import pick, store

NEIGHBOURS = 20
PROJECTIONS = 8
#: Probability that a true neighbour passes the stopping test.
CONFIDENCE = 0.97
#: Vectors in a cell, about; larger cells, such as one of equal vectors, are split by id.
CELL_ROWS = 20_000
#: Vectors that the upper tree is fitted on.
SAMPLE_ROWS = 50_000
LEAF_ROWS = 128
LEAVES_AT_ONCE = 16
QUERIES_AT_ONCE = 32
#: Queries of one cell that a task answers.
QUERY_ROWS = 2_000
SEED = 7


def chi_square_quantile(probability: float, freedom: int) -> float:
    """By bisection of the distribution function's series."""
    from math import exp, lgamma, log

    def below(x: float) -> float:
        half, shape = x / 2, freedom / 2
        term = exp(shape * log(half) - half - lgamma(shape + 1))
        total, k = term, 0
        while term > 1e-15 * total:
            k += 1
            term *= half / (shape + k)
            total += term
        return total

    low, high = 1e-9, 200.0 + 10 * freedom
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


class Tree:
    """A kd-tree: boxes of its leaves, and which points each one holds."""

    def __init__(self, points: np.ndarray, leaf_rows: int):
        self.members: list[np.ndarray] = []
        self.splits: list[tuple[int, float, int, int]] = []
        lows, highs = [], []

        def build(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> int:
            """Index of a split, or minus one minus that of a leaf."""
            spread = np.ptp(points[at], axis=0) if len(at) else np.zeros(points.shape[1])
            axis = int(spread.argmax())
            if len(at) > leaf_rows and spread[axis] > 0:
                cut = float(np.median(points[at, axis]))
                left = points[at, axis] < cut
                if not left.any():
                    left = points[at, axis] <= cut
                    cut = float(np.nextafter(cut, np.inf))
                index = len(self.splits)
                self.splits.append((axis, cut, 0, 0))
                below, above = high.copy(), low.copy()
                below[axis] = above[axis] = cut
                self.splits[index] = (axis, cut, build(at[left], low, below), build(at[~left], above, high))
                return index
            self.members.append(at)
            lows.append(low), highs.append(high)
            return -len(self.members)

        width = points.shape[1]
        self.root = build(np.arange(len(points)), np.full(width, -np.inf), np.full(width, np.inf))
        self.low, self.high = np.array(lows), np.array(highs)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point falls into."""
        found = np.zeros(len(points), np.int64)

        def walk(node: int, at: np.ndarray) -> None:
            if node < 0:
                found[at] = -node - 1
                return
            axis, cut, left, right = self.splits[node]
            below = points[at, axis] < cut
            walk(left, at[below]), walk(right, at[~below])

        walk(self.root, np.arange(len(points)))
        return found

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to each leaf's box."""
        gap = np.maximum(np.maximum(self.low - points[:, None], points[:, None] - self.high), 0)
        return (gap * gap).sum(axis=2)


@dataclass
class Cell:
    """The vectors of a cell, with a tree over their projections."""

    vectors: np.ndarray
    ids: np.ndarray
    places: np.ndarray

    def __post_init__(self) -> None:
        self.tree = Tree(self.places, LEAF_ROWS)

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, places: np.ndarray, bounds: np.ndarray, top: int, limit: float,
                length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of queries, vector ids and scores of the best vectors for a few queries that lie close together.

        Leaves are searched from the nearest on, for all queries at once, until
        the stopping test rules out the others for each.  Vectors that score worse
        than a query's bound may be left out.
        """
        norms = (vectors * vectors).sum(axis=1) + length
        boxes = self.tree.distances(places)
        waiting = np.argsort(boxes.min(axis=0), kind="stable")
        query, best, scores, last = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), bounds.copy()
        while True:
            # Squared distance of the last neighbour so far, among vectors of equal length.
            reach = np.maximum(norms - 2 * last, 0.0) * limit * (1 + 1e-9)
            waiting = waiting[(boxes[:, waiting] <= reach[:, None]).any(axis=0)]
            if not len(waiting):
                return query, best, scores
            rows = np.concatenate([self.tree.members[leaf] for leaf in waiting[:LEAVES_AT_ONCE]])
            waiting = waiting[LEAVES_AT_ONCE:]
            gap = self.places[rows, None] - places
            fits = ((gap * gap).sum(axis=2) <= reach) & (self.ids[rows, None] != ids)
            about = np.where(fits, self.vectors[rows] @ vectors.T, -np.inf)
            least = np.maximum(last, np.partition(about, -top, axis=0)[-top] if len(rows) > top else -np.inf)
            at, by = np.nonzero(fits & (about >= least - 1e-9 * (1 + norms)))
            # These inner products are the same for equal vectors wherever they stand.
            query, best = np.concatenate([query, by]), np.concatenate([best, self.ids[rows[at]]])
            scores = np.concatenate([scores, (self.vectors[rows[at]] * vectors[by]).sum(axis=1)])
            order = np.lexsort((best, -scores, query))
            query, best, scores = query[order], best[order], scores[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            last[query[rank == top - 1]] = np.maximum(bounds[query[rank == top - 1]], scores[rank == top - 1])
            query, best, scores = query[rank < top], best[rank < top], scores[rank < top]


def _search(top: int, limit: float, length: float):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if len(queries) and len(rows):
            cell = Cell(np.stack(rows["vector"].to_numpy()).astype(float), rows["vec_id"].to_numpy(),
                        np.stack(rows["place"].to_numpy()).astype(float))
            ids, bounds = queries["vec_id"].to_numpy(), queries["bound"].to_numpy(float)
            vectors, places = (np.stack(queries[name].to_numpy()).astype(float) for name in ("vector", "place"))
            near = np.argsort(cell.tree.leaf(places), kind="stable")
            for at in (near[i:i + QUERIES_AT_ONCE] for i in range(0, len(near), QUERIES_AT_ONCE)):
                query, best, scores = cell.nearest(ids[at], vectors[at], places[at], bounds[at], top, limit, length)
                found.append(pd.DataFrame({"query_id": ids[at][query], "vec_id": best, "score": scores}))
        return pd.concat(found)
    return run


def usable(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` with an id, finite components, not all zero, and the most common number of them.

    Repeated rows count once.
    """
    rows = pick(vectors, vec_id=id_column, vector=vector).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == F.lit(sizes["size"] if sizes else 0)).dropDuplicates()


def nearest(vectors: DataFrame, is_query, top: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` largest inner products of each query with the other vectors.

    ``vectors`` has ``vec_id`` and ``vector``; ``is_query`` is a condition on
    them.  Equal scores go to the smaller id.  No vectors give no rows.
    """
    spark = vectors.sparkSession
    square = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x * x)
    width, count, length = vectors.agg(F.max(F.size("vector")), F.count("*"), F.max(square)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    limit = chi_square_quantile(CONFIDENCE, PROJECTIONS)
    # The last row of directions belongs to the coordinate that evens out the lengths.
    directions = np.random.default_rng(SEED).standard_normal((width + 1, PROJECTIONS))

    def project(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                matrix = np.stack(part["vector"].to_numpy()).astype(float)
                inner = matrix @ directions[:-1]
                rest = np.sqrt(np.maximum(length - (matrix * matrix).sum(axis=1), 0))
                yield part.assign(place=list(inner + rest[:, None] * directions[-1]), seen_at=list(inner))

    placed = store(vectors.mapInPandas(project, "vec_id long, vector array<double>, place array<double>, seen_at array<double>"),
                   "near_places")
    sample = placed.select("place").sample(min(1.0, SAMPLE_ROWS / count), seed=SEED).limit(2 * SAMPLE_ROWS).toPandas()["place"]
    points = np.stack(sample.to_numpy()) if len(sample) else np.zeros((1, PROJECTIONS))
    upper = Tree(points, max(16, int(CELL_ROWS * len(points) / count)))

    def own_cell(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield part[["vec_id", "vector", "place"]].assign(cell=upper.leaf(np.stack(part["place"].to_numpy())))

    def asked_cells(first: bool):
        """Each query with its own cell at first, then with all others that it can't rule out."""
        def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                if not len(part):
                    continue
                places, cells = np.stack(part["seen_at"].to_numpy()), []
                home = upper.leaf(places)
                for vector, place, own, bound in zip(part["vector"], places, home, part["bound"], strict=True):
                    vector = np.asarray(vector, float)
                    reach = max(float(vector @ vector) + length - 2 * bound, 0.0) * limit
                    near = np.flatnonzero(upper.distances(place[None])[0] <= reach * (1 + 1e-9))
                    cells.append([own] if first else near[near != own])
                out = part[["vec_id", "vector", "bound"]].assign(place=part["seen_at"], cell=cells).explode("cell")
                yield out[out["cell"].notna()].astype({"cell": "int64"})
        return run

    rows = store(placed.mapInPandas(own_cell, "vec_id long, vector array<double>, place array<double>, cell long"), "near_cells")
    queries = placed.where(is_query)
    shards = rows.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(2 * CELL_ROWS)).cast("int").alias("shards"))

    def search(asked: DataFrame) -> DataFrame:
        """Pairs up blocks of queries with shards of vectors, cell by cell."""
        blocks = asked.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(QUERY_ROWS)).cast("int").alias("blocks"))
        plan = F.broadcast(shards.join(blocks, "cell"))  # a row for each leaf of the upper tree
        each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
        left = (asked.join(plan, "cell").withColumn("block", part("blocks")).withColumn("shard", each("shards")))
        right = (rows.join(plan, "cell").withColumn("shard", part("shards")).withColumn("block", each("blocks")))
        keys = ("cell", "shard", "block")
        return (left.drop("shards", "blocks").groupBy(*keys).cogroup(right.drop("shards", "blocks").groupBy(*keys))
                .applyInPandas(_search(top, limit, length), "query_id long, vec_id long, score double"))

    asked = "vec_id long, vector array<double>, bound double, place array<double>, cell long"
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    unbound = queries.withColumn("bound", F.lit(float("-inf")))
    first = store(ranked(search(unbound.mapInPandas(asked_cells(True), asked))), "near_first")
    bounds = first.where(F.col("rank") == top).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    told = queries.join(bounds, "vec_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
    second = search(told.mapInPandas(asked_cells(False), asked))
    return ranked(first.drop("rank").union(second)).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(embeddings: DataFrame, every: int = 20) -> DataFrame:
    """The nearest neighbours of each embedding whose id is divisible by ``every``."""
    return nearest(usable(embeddings), F.col("vec_id") % every == 0)
