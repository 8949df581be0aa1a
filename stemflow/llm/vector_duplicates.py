"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors with a cosine of at least t are at most sqrt(2 - 2t) apart. After
a rotation the coordinates are split into blocks, and each block gets a part
of that squared distance in proportion to its share of the variance. A pair
within the whole budget must be within the part of at least one block, so a
range join per block finds all pairs as candidates, which are then compared
exactly. Each range join cuts its block's leading coordinate into strips, and
crowded strips into tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemflow.llm.components import connected_components
from stemflow.llm.vectors import matrix, sampled, usable_vectors
from stemflow.session import work_root

TRAINING_VECTORS = 10_000   # vectors to fit the rotation by, about; the same ones on every run
BLOCKS = 4
STRIP_RADII = 4.0           # width of a strip, in join radii of its block
TILE_VECTORS = 4_096        # a unit compares about two tiles of so many vectors
VERIFIED_TOGETHER = 16_384  # candidate pairs compared at once
ROUNDING = 1e-9             # leeway of candidate distances; the exact comparison has none


def fit_rotation(vectors: np.ndarray, blocks: int = BLOCKS) -> tuple[np.ndarray, np.ndarray]:
    """A rotation, and for each rotated coordinate its block.

    Principal directions are dealt out to and fro, the strongest first, so
    that blocks have similar variance and each begins with a strong one.
    """
    _, directions = np.linalg.eigh(vectors.T @ vectors)
    rotation = directions[:, ::-1]
    turn = np.arange(rotation.shape[1])
    there, back = turn % blocks, blocks - 1 - turn % blocks
    return rotation, np.where(turn // blocks % 2 == 0, there, back)


def vector_duplicates(rows: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                      vector_col: str = "embedding", label_col: str | None = "label") -> DataFrame:
    """One row per input row: ``id_col``, ``n_links``, ``component_id``, ``kept``.

    Vectors whose cosine is at least ``threshold`` are linked, with
    ``label_col`` only if their labels are equal and not null. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the row holding it.

    Vectors that are null, zero, of another than the commonest length, or
    that hold null or non-finite components stay alone, as do rows without an
    id. Each of several equal rows counts as a vector of its own. Other
    columns are ignored, whatever their names.
    """
    spark = rows.sparkSession
    work_root(spark)
    label = F.col(label_col).cast("string") if label_col else F.lit("")
    named = rows.select(F.col(id_col).cast("long").alias("id"), label.alias("label"), F.col(vector_col).alias("vector"))
    keys = [F.xxhash64("label", "vector").alias("key_a"), F.xxhash64(F.lit(1), "vector", "label").alias("key_b")]
    alike = usable_vectors(named.where("id is not null and label is not null"), "vector").select("*", *keys)
    classes = (alike.groupBy("key_a", "key_b").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).checkpoint())
    links = _linked(classes, threshold).checkpoint()

    roots = connected_components(links.where("other is not null"), "id", "other").toDF("class_id", "root")
    counts = links.groupBy(F.col("id").alias("at")).agg(F.sum("n").alias("n"))
    found = (classes.select("key_a", "key_b", F.col("id").alias("class_id"), "copies")
             .join(roots, "class_id", "left").join(counts, F.col("at") == F.col("class_id"), "left")
             .select("key_a", "key_b", F.coalesce("root", "class_id").alias("root"),
                     (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    members = alike.select("id", "key_a", "key_b").join(found, ["key_a", "key_b"]).groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("root").alias("root"))
    component = F.coalesce("root", "id")
    return (named.select("id").join(members, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))


def _linked(classes: DataFrame, threshold: float) -> DataFrame:
    """Per class ``id`` and unit: ``n`` vectors linked to it, and one ``other`` class to reach them by."""
    spark = classes.sparkSession
    sample = classes.transform(sampled, "id", TRAINING_VECTORS).select("vector").toArrow()
    if not len(sample):
        sample = classes.select("vector").limit(1).toArrow()
    if not len(sample):
        return spark.createDataFrame([], "id long, n long, other long")
    training = _unit(matrix(sample["vector"]))
    rotation, block_of = fit_rotation(training)
    spread = ((training @ rotation) ** 2).sum(axis=0)
    parts = np.bincount(block_of, spread)
    budgets = (2 - 2 * threshold) * parts / parts.sum() + ROUNDING
    radii = np.sqrt(budgets)
    leading = np.array([np.flatnonzero(block_of == b)[0] for b in range(len(parts))])

    def in_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once per block in its own strip, and as a guest in the next if within reach."""
        for batch in batches:
            if not len(batch):
                continue
            at = (_unit(matrix(batch.column("vector"))) @ rotation)[:, leading] / (STRIP_RADII * radii)
            strip = np.floor(at).astype(np.int64)
            guest = at - strip >= 1 - 1.001 / STRIP_RADII
            for shift, chosen in ((0, np.ones_like(guest)), (1, guest)):
                row, block = np.nonzero(chosen)
                picked = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*picked.columns, pa.array(block, pa.int32()), pa.array(strip[row, block] + shift),
                     pa.array(np.full(len(row), bool(shift)))],
                    names=["id", "copies", "label", "vector", "block", "strip", "guest"])

    kind = classes.schema["vector"].dataType.simpleString()
    fields = f"id long, copies long, label string, vector {kind}, block int, strip long, guest boolean"
    strips = classes.select("id", "copies", "label", "vector").mapInArrow(in_strips, fields)
    sizes = (strips.groupBy("label", "block", "strip").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("tiles", F.ceil(F.col("n") / TILE_VECTORS).cast("int")).drop("n"))
    units = (strips.join(sizes, ["label", "block", "strip"])
             .withColumn("tile", F.pmod(F.hash("id"), "tiles"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("id", "copies", "vector", "block", "guest", "tile",
                     F.xxhash64("label", "block", "strip", F.least("tile", "with"), F.greatest("tile", "with"))
                     .alias("unit")))

    def compared(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        tile, guest = table["tile"].to_numpy(), table["guest"].to_numpy()
        block = table["block"][0].as_py()
        vectors = _unit(matrix(table["vector"]))
        turned = vectors @ rotation
        own = turned[:, block_of == block]
        n, label = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        across = len(np.unique(tile)) > 1
        pairs = [_verified(vectors, turned, a, b, block, block_of, budgets, threshold)
                 for a, b in _candidates(own, budgets[block], tile, guest, across)]
        if pairs:
            a, b = (np.concatenate(side) for side in zip(*pairs))
            np.add.at(n, a, copies[b])
            np.add.at(n, b, copies[a])
            label = _smallest_reached(len(ids), a, b)
        some = n > 0
        return pa.table({"id": ids[some], "n": n[some], "other": ids[label][some]})

    return units.groupBy("unit").applyInArrow(compared, "id long, n long, other long")


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _candidates(own: np.ndarray, budget: float, tile: np.ndarray, guest: np.ndarray,
                across: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within a block's budget, some at a time; two guests meet in their own strip instead."""
    squares = (own ** 2).sum(axis=1)
    for start in range(0, len(own), 256):
        rows = slice(start, start + 256)
        near = squares[rows, None] + squares - 2 * own[rows] @ own.T <= budget + ROUNDING
        near &= np.arange(len(own)) > np.arange(len(own))[rows, None]
        near &= ~(guest[rows, None] & guest)
        if across:
            near &= tile[rows, None] != tile
        a, b = np.nonzero(near)
        for at in range(0, len(a), VERIFIED_TOGETHER):
            yield a[at:at + VERIFIED_TOGETHER] + start, b[at:at + VERIFIED_TOGETHER]


def _verified(vectors: np.ndarray, turned: np.ndarray, a: np.ndarray, b: np.ndarray, block: int,
              block_of: np.ndarray, budgets: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that are linked and that this block is the first to find."""
    linked = (vectors[a] * vectors[b]).sum(axis=1) >= threshold
    a, b = a[linked], b[linked]
    apart = (turned[a] - turned[b]) ** 2
    within = np.stack([apart[:, block_of == k].sum(axis=1) <= budgets[k] for k in range(block + 1)])
    first = within[block] & ~within[:block].any(axis=0)
    return a[first], b[first]


def _smallest_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the first one that links lead to."""
    reached = np.arange(count)
    while True:
        wider = reached.copy()
        np.minimum.at(wider, a, reached[b])
        np.minimum.at(wider, b, reached[a])
        wider = wider[wider]
        if (wider == reached).all():
            return reached
        reached = wider
