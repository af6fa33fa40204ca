"""Nearest neighbours through a hierarchical k-means tree.

A tree of cluster centres is fitted on a bounded sample. Every vector is filed
under a leaf. A query walks the tree best bin first: a priority queue holds the
branches seen so far, and the nearest one is opened next. It visits as many
leaves as a calibration against exact search on the sample found necessary, and
goes on while the next branch isn't clearly farther than the neighbours found.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsift.llm.components import stored

#: Most vectors that the tree is fitted and calibrated on.
SAMPLE_ROWS = 20_000
#: Most vectors that one task searches at a time.
SHELF_ROWS = 32_000
#: Most queries that one task answers at a time.
BLOCK_ROWS = 4_000

PAIRS = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """Centres of all nodes and the children of each; a node without children is a leaf."""

    centres: np.ndarray
    children: list[np.ndarray]
    k: int = 10
    #: Sample vectors of each leaf.
    members: dict[int, np.ndarray] = field(default_factory=dict)
    #: Leaves that every walk visits.
    visits: int = 1
    #: A walk ends where the next branch is farther than the k-th neighbour by more than this factor.
    margin: float = 0.0

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        waiting = [0]
        while waiting:
            at = waiting.pop()
            if len(self.children[at]):
                rows = np.flatnonzero(node == at)
                if len(rows):
                    node[rows] = self.children[at][_nearest(vectors[rows], self.centres[self.children[at]])]
                waiting.extend(self.children[at].tolist())
        return node

    def walk(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Leaves in best-bin-first order, each with the next branch's distance over that of the k-th neighbour so far.

        Neighbours are looked for among the sample's vectors, so the true k-th one
        is no farther. One more than k is asked for, as the query may be in the sample.
        """
        queue, near = [(0.0, 0)], np.full(self.k + 1, np.inf)
        while queue:
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if len(below):
                gaps = ((self.centres[below] - query) ** 2).sum(1)
                for gap, child in zip(gaps.tolist(), below.tolist(), strict=True):
                    heapq.heappush(queue, (gap, child))
                continue
            if node in self.members:
                gaps = ((self.members[node] - query) ** 2).sum(1)
                near = np.partition(np.append(near, gaps), self.k)[: self.k + 1]
            farthest = float(near[self.k])
            yield node, (queue[0][0] / farthest) ** 0.5 if queue and farthest else np.inf

    def leaves_near(self, query: np.ndarray) -> list[int]:
        """Leaves that the query's walk visits."""
        found = []
        for leaf, farther in self.walk(query):
            found.append(leaf)
            if len(found) >= self.visits and farther > self.margin:
                break
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * vectors @ centres.T, axis=1)


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        near = _nearest(vectors, centres)
        sums = np.stack([vectors[near == i].sum(0) for i in range(k)])
        counts = np.bincount(near, minlength=k)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres, _nearest(vectors, centres)


def fit_tree(vectors: np.ndarray, branches: int = 16, leaf_rows: int = 64, recall: float = 0.97, k: int = 10) -> Tree:
    """Split until a leaf holds at most `leaf_rows` sample vectors, then calibrate how far walks go.

    `recall` is reached on average by the number of visits alone, and by the
    margin among the most isolated tenth and hundredth of the vectors too.
    """
    rng = np.random.default_rng(0)
    centres, children = [np.zeros(vectors.shape[1])], [np.zeros(0, np.int64)]
    waiting = [(0, np.arange(len(vectors)))]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= leaf_rows:
            continue
        # No more parts than leave each about half full, or walks would visit many tiny leaves.
        means, near = _k_means(vectors[rows], min(branches, len(rows), math.ceil(2 * len(rows) / leaf_rows)), rng)
        parts = [rows[near == i] for i in range(len(means))]
        if max(map(len, parts)) == len(rows):
            continue  # equal vectors can't be split
        children[node] = np.arange(len(centres), len(centres) + len(means))
        for mean, part in zip(means, parts, strict=True):
            waiting.append((len(centres), part))
            centres.append(mean)
            children.append(np.zeros(0, np.int64))
    tree = Tree(np.array(centres), children, k)
    leaf = tree.leaf_of(vectors)
    order = np.argsort(leaf, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
        # Only leaves of equal vectors are larger.
        tree.members[int(leaf[rows[0]])] = vectors[rows[:leaf_rows]].astype(np.float32)

    tried = rng.choice(len(vectors), min(3000, len(vectors)), replace=False)
    nearest, reach = _exact(vectors, tried, k)
    ranks, _ = _needed(tree, vectors[tried[:300]], leaf[nearest[:300]])
    # Visits that reach this share of the true neighbours.
    tree.visits = int(np.quantile(ranks, recall, method="higher")) if ranks.size else sum(not len(c) for c in children)
    isolated = np.argsort(-reach, kind="stable")[: math.ceil(len(tried) / 10)]
    _, margins = _needed(tree, vectors[tried[isolated]], leaf[nearest[isolated]])
    if margins.size:
        parts = margins, margins[: math.ceil(len(margins) / 10)]
        tree.margin = max(float(np.quantile(part, recall, method="higher")) for part in parts)
    return tree


def _exact(vectors: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k vectors nearest to each of these rows, and the squared distance of the farthest of them."""
    k = min(k, len(vectors) - 1)
    squares, nearest, reach = (vectors**2).sum(1), [], []
    for at in range(0, len(rows), 50):
        part = rows[at : at + 50]
        gaps = squares + squares[part, None] - 2 * vectors[part] @ vectors.T
        gaps[np.arange(len(part)), part] = np.inf
        near = np.argpartition(gaps, max(k - 1, 0), axis=1)[:, :k]
        nearest.append(near)
        reach.append(np.take_along_axis(gaps, near, 1).max(1, initial=0))
    return np.concatenate(nearest), np.concatenate(reach)


def _needed(tree: Tree, queries: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Visits, and the margin beyond `tree.visits`, with which each query's walk reaches each of these leaves."""
    ranks, margins = np.zeros(leaves.shape, np.int64), np.zeros(leaves.shape)
    for row, (query, wanted) in enumerate(zip(queries, leaves, strict=True)):
        missing, margin = set(wanted.tolist()), 0.0
        if not missing:
            continue
        for rank, (leaf, farther) in enumerate(tree.walk(query), 1):
            if leaf in missing:
                ranks[row, wanted == leaf], margins[row, wanted == leaf] = rank, margin
                missing.remove(leaf)
                if not missing:
                    break
            if rank >= tree.visits:
                margin = max(margin, farther)
    return ranks, margins


def usable(vector: Column) -> Column:
    """Vectors that aren't NULL or zero and hold only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _filed(rows: DataFrame, tree: Tree) -> DataFrame:
    """Rows with their leaf and their distance from its centre."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            leaf = tree.leaf_of(vectors)
            reach = np.sqrt(((vectors - tree.centres[leaf]) ** 2).sum(1))
            yield batch.append_column("leaf", pa.array(leaf)).append_column("reach", pa.array(reach))

    return rows.mapInArrow(file, "id long, vector array<float>, leaf long, reach double")


def _walked(queries: DataFrame, tree: Tree) -> DataFrame:
    """Queries with the leaves that their walks visit, in order."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = [tree.leaves_near(v) for v in _matrix(batch.column("vector"))]
            yield batch.append_column("visits", pa.array(visits, pa.list_(pa.int64())))

    return queries.mapInArrow(walk, "id long, vector array<float>, visits array<long>")


def _shelves(leaves: list, nodes: int, most: int = SHELF_ROWS) -> np.ndarray:
    """Put leaves, given as rows with `leaf` and `rows`, on numbered shelves of at most `most` vectors, siblings together.

    A leaf with more vectors has a shelf of its own. Other nodes of the tree get -1.
    """
    shelf = np.full(nodes, -1)
    number, held = 0, 0
    for row in sorted(leaves, key=lambda r: r.leaf):
        if held and held + row.rows > most:
            number, held = number + 1, 0
        shelf[row.leaf], held = number, held + row.rows
    return shelf


def _stops(walked: DataFrame, centres: np.ndarray, shelf: np.ndarray, radius: np.ndarray, first: bool) -> DataFrame:
    """One row for each shelf that a query's walk leads to, with the leaves to visit there.

    `first` takes only the shelf of the query's nearest leaf. Otherwise come the
    others, without leaves whose vectors are all farther away than `limit`, the
    distance of the query's k-th neighbour so far.
    """

    def stop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, limits = _matrix(batch.column("vector")), batch.column("limit").to_numpy()
            rows, shelves, leaves = [], [], []
            for row, vector in enumerate(vectors):
                visited = batch.column("visits")[row].values.to_numpy()
                visited = visited[shelf[visited] >= 0]
                if not len(visited):
                    continue
                nearest = shelf[visited] == shelf[visited[0]]
                visited = visited[nearest == first]
                gaps = np.sqrt(((centres[visited] - vector) ** 2).sum(1)) - radius[visited]
                visited = visited[gaps <= limits[row] * (1 + 1e-9) + 1e-9]
                for number in np.unique(shelf[visited]).tolist():
                    rows.append(row)
                    shelves.append(number)
                    leaves.append(visited[shelf[visited] == number])
            columns = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "vector", "limit")]
            columns += [pa.array(shelves, pa.int64()), pa.array(leaves, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "limit", "shelf", "leaves"])

    return walked.mapInArrow(stop, "id long, vector array<float>, limit double, shelf long, leaves array<long>")


def _nearest_pairs(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, best: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and vector that can be among the query's nearest, all within rounding.

    `best` holds each query's smallest squared distances so far and is updated.
    """
    centre = vectors.mean(0)
    vectors, queries = vectors - centre, queries - centre
    squares, own = (vectors**2).sum(1), (queries**2).sum(1)[:, None]
    gaps = squares + own - 2 * queries @ vectors.T
    gaps[query_ids[:, None] == ids] = np.inf
    k = best.shape[1]
    best[:] = np.partition(np.concatenate([best, gaps], 1), k - 1, axis=1)[:, :k]
    rounding = 1e-12 * (squares.max() + own[:, 0])
    return np.nonzero((gaps <= (best.max(1) + rounding)[:, None]) & (gaps < np.inf))


def _compare(k: int):
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        """The k vectors of `left` nearest to each query of `right`, none farther than its limit."""
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            order = np.argsort(left.column("leaf").to_numpy(), kind="stable")
            leaf, ids = left.column("leaf").to_numpy()[order], left.column("id").to_numpy()[order]
            vectors, queries = _matrix(left.column("vector"))[order], _matrix(right.column("vector"))
            query_ids, limits = right.column("id").to_numpy(), right.column("limit").to_numpy()
            visits = right.column("leaves").combine_chunks()
            visitor = np.repeat(np.arange(len(visits)), pc.list_value_length(visits).to_numpy())
            visited = visits.flatten().to_numpy()
            best = np.repeat((limits**2 * (1 + 1e-12))[:, None], k, 1)
            bounds = np.append(np.flatnonzero(np.append(True, leaf[1:] != leaf[:-1])), len(leaf))
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                callers = visitor[visited == leaf[start]]
                step = max(1, (1 << 21) // (end - start))
                for at in range(0, len(callers), step):
                    part = callers[at : at + step]
                    nearest = best[part]
                    row, column = _nearest_pairs(ids[start:end], vectors[start:end], query_ids[part], queries[part], nearest)
                    best[part] = nearest
                    row, column = part[row], column + start
                    exact = np.sqrt(((vectors[column] - queries[row]) ** 2).sum(1))
                    out.append((row, ids[column], exact))
            row, found, exact = (np.concatenate(c) for c in zip(*out, strict=True))
            order = np.lexsort((found, exact, row))
            row, found, exact = row[order], found[order], exact[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            keep = (place < k) & (exact <= limits[row])
            out = [(query_ids[row[keep]], found[keep], exact[keep])]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out[0], strict=True)))

    return compare


def _compared(filed: DataFrame, shelves: DataFrame, stops: DataFrame, k: int) -> DataFrame:
    """Compare queries with the leaves they visit, a bounded number of vectors and queries at a time."""
    asked = stops.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("query_blocks"))
    # One row for each shelf of leaves, whose number is bounded by the sample.
    sizes = F.broadcast(shelves.groupBy("shelf").agg(F.ceil(F.sum("rows") / SHELF_ROWS).cast("int").alias("blocks")).join(asked, "shelf"))

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        """Put each row in one block of its own side and copy it to every block of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        columns = [c for c in side.columns if c != "shelf"]
        return side.join(sizes, "shelf").select(
            *columns, "shelf", F.expr(f"pmod(xxhash64(id), {own})").cast("int").alias(own), every.alias(other)
        )

    keys = ["shelf", "blocks", "query_blocks"]
    vectors = filed.join(F.broadcast(shelves.select("leaf", "shelf")), "leaf").select("id", "vector", "leaf", "shelf")
    left, right = spread(vectors, "blocks", "query_blocks"), spread(stops, "query_blocks", "blocks")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_compare(k), PAIRS)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The k nearest other rows found for each row that `queries` selects, nearest first.

    Takes vec_id and embedding; other columns are not read. `score` is the
    Euclidean distance in double precision, and ties go to the smaller vec_id.
    Rows without an id and vectors that are NULL, zero or not finite take no
    part, nor do vectors of another length than most. A query with fewer than k
    candidates gets them all if its walk reaches them.

    Of equal vectors only the k + 1 with the smallest ids can be results, so
    others are not filed. Each query first searches the leaves around its own.
    The k-th distance found there limits the rest of its walk: leaves that lie
    beyond it are skipped, and only nearer vectors are sent back.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    taking_part = vectors.where("vec_id IS NOT NULL").where(usable(F.col("embedding")))
    usual = taking_part.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    taking_part = taking_part.where(F.size("embedding") == usual.size)
    columns = F.col("vec_id").alias("id"), F.col("embedding").cast("array<float>").alias("vector")
    rows = taking_part.select(*columns)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    tree = fit_tree(_matrix(sample.column("vector")), k=k)
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    filed = stored(_filed(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("id", "vector"), tree), "filed-vectors")

    # At most one row for each leaf of the tree, whose number is bounded by the sample.
    leaves = filed.groupBy("leaf").agg(F.count("*").alias("rows"), F.max("reach").alias("radius")).collect()
    shelf, radius = _shelves(leaves, len(tree.centres)), np.zeros(len(tree.centres))
    for row in leaves:
        radius[row.leaf] = row.radius
    shelves = spark.createDataFrame([(r.leaf, int(shelf[r.leaf]), r.rows) for r in leaves], "leaf long, shelf long, rows long")

    asked = stored(_walked(taking_part.where(queries).select(*columns), tree), "walks")
    everywhere = F.lit(float("inf"))
    start = _stops(asked.withColumn("limit", everywhere), tree.centres, shelf, radius, first=True)
    near = stored(_compared(filed, shelves, start, k), "near-vectors")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    reached = near.distinct().withColumn("place", place).where(F.col("place") == k).select(F.col("query_id").alias("id"), F.col("score").alias("limit"))
    limited = asked.join(reached, "id", "left").withColumn("limit", F.coalesce("limit", everywhere))
    beyond = _compared(filed, shelves, _stops(limited, tree.centres, shelf, radius, first=False), k)
    found = near.union(beyond).distinct().withColumn("rank", place)
    return found.select("query_id", "rank", "vec_id", "score").where(F.col("rank") <= k)
