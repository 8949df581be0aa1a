"""Nearest-neighbour search by an inverted multi-index.

Both halves of the vectors are quantised separately, so a few centroids per
half make many cells. For each query a heap visits the pairs of centroids
from the nearest on, until their cells hold the share of all vectors that is
to be looked at; those are then compared exactly. Nearness is the inner
product, hence the distance of a centroid is its inner product taken negative.

Vectors are stored by cell: neighbouring small cells share a block, large ones
are cut into several. A query is sent only to the blocks of cells it visits.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stemflow.llm.vectors import matrix, sampled, usable_vectors
from stemflow.session import work_root

TRAINING_VECTORS = 10_000   # vectors to place centroids by, about; the same ones on every run
CENTROIDS = 64              # per half
VISITED_SHARE = 0.5         # share of all vectors to compare each query with
VISITED_AT_LEAST = 2_000    # and their number, if there are so many
BLOCK_VECTORS = 4_096       # vectors and queries that meet in one task, about
BLOCK_QUERIES = 16_384
SCORED_TOGETHER = 256       # queries that a task compares with its block at once
LEEWAY = 1e-9               # rounding allowed for between two ways of summing one product, relative


def fit_halves(vectors: np.ndarray, count: int = CENTROIDS) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of the left and of the right halves."""
    cut = vectors.shape[1] // 2
    return _centroids(vectors[:, :cut], count), _centroids(vectors[:, cut:], count)


def _centroids(rows: np.ndarray, count: int) -> np.ndarray:
    unique = np.unique(rows, axis=0)
    centroids = unique[np.random.default_rng(5).permutation(len(unique))[:count]]
    for _ in range(15):
        nearest = _nearest(rows, centroids)
        centroids = np.array([rows[nearest == k].mean(axis=0) if (nearest == k).any() else centroids[k]
                              for k in range(len(centroids))])
    return centroids


def _nearest(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(axis=1) - 2 * rows @ centroids.T).argmin(axis=1)


def reach(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: int) -> float:
    """Summed distance up to which cells must be visited to see ``wanted`` vectors.

    ``first`` and ``second`` are a query's distances to the centroids of each
    half, ``held`` how many vectors each pair of them holds.
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[rows].tolist(), second[columns].tolist()
    held = held[np.ix_(rows, columns)].tolist()
    heap, done, seen, distance = [(a[0] + b[0], 0, 0)], [0] * len(a), 0, -np.inf
    while heap and seen < wanted:
        distance, i, j = heappop(heap)
        seen += held[i][j]
        done[i] = j + 1
        # a neighbour is due once the cells before it in its row and column are done
        if i + 1 < len(a) and done[i + 1] == j:
            heappush(heap, (a[i + 1] + b[j], i + 1, j))
        if j + 1 < len(b) and (i == 0 or done[i - 1] > j + 1):
            heappush(heap, (a[i] + b[j + 1], i, j + 1))
    return distance


def stored_blocks(held: np.ndarray, left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First block of every cell, and the number of blocks it is dealt out to.

    Cells are taken in an order in which neighbours have similar centroids.
    A block is closed when the next cell would take it over ``size`` vectors;
    a cell with more than that gets blocks of its own.
    """
    along = [np.argsort(_leading(half), kind="stable") for half in (left, right)]
    counts = held.ravel()
    tiles = np.maximum(1, -(-counts // size))
    first, block, filled = np.zeros(len(counts), dtype=np.int64), 0, 0
    for cell in (along[0][:, None] * len(right) + along[1]).ravel().tolist():
        if filled and filled + counts[cell] > size:
            block, filled = block + 1, 0
        first[cell] = block
        filled += counts[cell]
        if tiles[cell] > 1:
            block, filled = block + int(tiles[cell]), 0
    return first, tiles


def _leading(centroids: np.ndarray) -> np.ndarray:
    """Where centroids lie along the direction in which they differ most."""
    centred = centroids - centroids.mean(axis=0)
    return centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray,
                     visited: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``queries`` and ``x`` for the ``k`` best pairs of each query, with their exact scores.

    One matrix product finds the pairs that may be among the best, and only
    their scores are summed anew, in an order that no block changes.
    """
    rough = np.where(visited & (query_ids[:, None] != ids), queries @ x.T, -np.inf)
    least = np.partition(rough, -k, axis=1)[:, -k] if len(x) > k else np.full(len(queries), -np.inf)
    slack = LEEWAY * np.linalg.norm(queries, axis=1) * np.linalg.norm(x, axis=1).max()
    query, row = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
    scores = (x[row] * queries[query]).sum(axis=1)
    order = np.lexsort((ids[row], -scores, query))
    query, row, scores = query[order], row[order], scores[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], row[best], scores[best]


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``rows`` found for each query: ``query_id``, ``rank``, ``id_col``, ``score``.

    ``score`` is the inner product in double precision; ties go to the
    smaller id. A query is never its own neighbour. Vectors that are null,
    zero, of another than the commonest length, or that hold null or
    non-finite components take no part, nor do rows without an id. Of rows
    with the same id only the smallest vector counts. Other columns are
    ignored, whatever their names; without vectors the result is empty.
    """
    spark = rows.sparkSession
    work_root(spark)

    def single(table: DataFrame) -> DataFrame:
        named = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return usable_vectors(named.where("id is not null"), "vector").groupBy("id").agg(
            F.min("vector").alias("vector"))

    base = single(rows).checkpoint()
    sample = base.transform(sampled, "id", TRAINING_VECTORS).select("vector").toArrow()
    total = base.count()
    if not total:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    training = matrix(sample["vector"]) if len(sample) else matrix(base.select("vector").limit(1).toArrow()["vector"])
    left, right = fit_halves(training)
    cut, size = left.shape[1], training.shape[1]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column(1))
                cell = _nearest(x[:, :cut], left) * len(right) + _nearest(x[:, cut:], right)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())],
                                                 names=["id", "vector", "cell"])

    kind = base.schema["vector"].dataType.simpleString()
    index = base.mapInArrow(coded, f"id long, vector {kind}, cell int").checkpoint()
    held = np.zeros(len(left) * len(right), dtype=np.int64)
    for row in index.groupBy("cell").count().collect():   # at most one row per pair of centroids
        held[row["cell"]] = row["count"]
    first_block, tiles = stored_blocks(held, left, right, BLOCK_VECTORS)
    filled = held > 0
    held = held.reshape(len(left), len(right))
    wanted = max(VISITED_AT_LEAST, int(VISITED_SHARE * total))

    def aimed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the distance it looks up to and the blocks of the cells within."""
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column(1))
            limits, blocks = [], []
            for first, second in zip(-x[:, :cut] @ left.T, -x[:, cut:] @ right.T):
                leeway = LEEWAY * (np.abs(first).max() + np.abs(second).max())
                limits.append(reach(first, second, held, wanted) + leeway)
                cells = np.flatnonzero(((first[:, None] + second) <= limits[-1]).ravel() & filled)
                ends = np.zeros(int((first_block + tiles).max()) + 1, dtype=np.int64)
                np.add.at(ends, first_block[cells], 1)
                np.add.at(ends, first_block[cells] + tiles[cells], -1)
                blocks.append(np.flatnonzero(ends.cumsum() > 0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(limits, pa.float64()), pa.array(blocks, pa.list_(pa.int64()))],
                names=["id", "vector", "reach", "blocks"])

    asked = single(queries).where(F.size("vector") == size).mapInArrow(
        aimed, f"id long, vector {kind}, reach double, blocks array<long>").checkpoint()
    groups = max(1, -(-asked.count() // BLOCK_QUERIES))
    group = F.pmod(F.xxhash64("id"), F.lit(groups))
    places = spark.createDataFrame(
        pa.table({"cell": pa.array(np.arange(len(tiles)), pa.int32()), "first_block": first_block, "tiles": tiles}))
    stored = (index.join(F.broadcast(places), "cell")   # one row per pair of centroids
              .withColumn("block", F.col("first_block") + F.pmod(F.xxhash64("id"), F.col("tiles")))
              .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
              .select("id", "vector", "cell", "block", "group"))
    sent = asked.select("id", "vector", "reach", F.explode("blocks").alias("block"), group.alias("group"))

    def compared(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(stored):
            ids, x = stored["id"].to_numpy(), matrix(stored["vector"])
            one, two = np.divmod(stored["cell"].to_numpy(), len(right))
            for at in range(0, len(asked), SCORED_TOGETHER):
                some = asked.slice(at, SCORED_TOGETHER)
                queries, query_ids = matrix(some["vector"]), some["id"].to_numpy()
                first, second = -queries[:, :cut] @ left.T, -queries[:, cut:] @ right.T
                visited = first[:, one] + second[:, two] <= some["reach"].to_numpy()[:, None]
                query, row, scores = nearest_in_block(queries, query_ids, x, ids, visited, k)
                out.append((query_ids[query], ids[row], scores))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.empty(0)] * 3
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    found = (sent.groupBy("group", "block").cogroup(stored.groupBy("group", "block"))
             .applyInArrow(compared, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
