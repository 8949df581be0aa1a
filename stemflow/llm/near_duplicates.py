"""Near-duplicate texts by b-bit MinHash, with every link confirmed on whole shingle sets.

Texts with equal sets form one class, which one member represents from then
on. Bands of minima put similar representatives into common buckets. The low
bits of the minima, packed into bit planes, estimate similarities inside each
bucket by bit counts before any text is fetched. Only what may reach the
threshold stays together in a group, so passages that many texts share don't
chain them into huge groups.

Inside a group, pairs that may reach the threshold are compared exactly. Large
buckets and groups are cut into tiles, each pair of tiles being one unit of
work, and a unit reports only as many links as it needs to connect its members,
never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemflow.llm.components import connected_components
from stemflow.llm.shingles import mixed, shingle_set
from stemflow.session import work_root

BAND_ROWS = 5            # minima per band
MISS_RATE = 1e-5         # chance that a pair right at the threshold shares no band
BITS = 2                 # low bits kept of each minimum
ESTIMATE_SLACK = 6.0     # standard errors by which an estimate may fall short of the threshold
TILE_TEXTS = 512         # a unit compares at most about two tiles of so many texts
TILE_SHINGLES = 400_000  # or of so many shingles
TILE_PRINTS = 4_096      # the same for units that compare packed bits only

FINGERPRINT = "id long, n_shingles long, set_a long, set_b long, bands array<long>, planes binary"


def band_count(threshold: float) -> int:
    """Bands needed so that a pair at the threshold is missed at most at ``MISS_RATE``."""
    return math.ceil(math.log(MISS_RATE) / math.log(1 - threshold ** BAND_ROWS))


@lru_cache
def _hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    factors = random.integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, random.integers(0, 2**63, count, dtype=np.uint64)


def _minima(hashes: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of a non-empty set under ``count`` hash functions."""
    factors, shifts = _hash_functions(count)
    smallest = np.full(count, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), 512):
        block = hashes[start:start + 512, None] * factors + shifts
        np.minimum(smallest, block.min(axis=0), out=smallest)
    return smallest


def _bit_planes(minima: np.ndarray) -> bytes:
    """Bit k of every minimum, packed; one plane after the other for the lowest ``BITS`` bits."""
    low = mixed(minima)
    return b"".join(np.packbits((low >> np.uint64(k)).astype(np.uint8) & 1).tobytes()
                    for k in range(BITS))


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int,
                 threshold: float) -> DataFrame:
    """Set size, a 128-bit key of the whole set, band keys and packed low bits per row."""
    bands = band_count(threshold)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(1, bands + 1, dtype=np.uint64)
        for batch in batches:
            out = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = shingle_set(text.as_py(), words)
                if not len(hashes):
                    out.append((key, 0, 0, 0, [], b""))
                    continue
                minima = _minima(hashes, bands * BAND_ROWS)
                band_keys = salt
                for row in minima.reshape(bands, BAND_ROWS).T:
                    band_keys = mixed(band_keys ^ row)
                whole = np.array([hashes.sum(), mixed(hashes).sum()], dtype=np.uint64)
                out.append((key, len(hashes), *whole.view(np.int64).tolist(),
                            band_keys.view(np.int64), _bit_planes(minima)))
            columns = list(zip(*out)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                    pa.binary()))],
                names=["id", "n_shingles", "set_a", "set_b", "bands", "planes"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(per_batch, FINGERPRINT))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per input row: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Texts whose sets of distinct ``words``-word shingles have a Jaccard
    similarity of at least ``threshold`` are linked; ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the row holding it.
    Words are runs of anything but ASCII white space, A-Z read as a-z.

    Null, empty and blank texts have no shingles and stay alone. Repeated
    rows get equal results. A row without an id joins its component without
    lending it an id. Other columns, whatever their names, are ignored; an
    empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, words, threshold).checkpoint()
    shown = prints.where("n_shingles > 0")
    classes = shown.groupBy("set_a", "set_b").agg(F.min("id").alias("class_id"))
    members = (prints.where("n_shingles > 0 and id is not null")
               .join(classes, ["set_a", "set_b"]).where("id = class_id")
               .select("id", "n_shingles", "bands", "planes").checkpoint())
    links = confirmed_links(docs, id_col, text_col, words, threshold, candidate_groups(members, threshold))
    roots = connected_components(links).toDF("class_id", "root")
    whole = classes.join(roots, "class_id", "left").select(
        "set_a", "set_b", F.coalesce("root", "class_id").alias("root"))
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("root")), F.col("id"))
    return (prints.select("id", "n_shingles", "set_a", "set_b")
            .join(whole, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))


def candidate_groups(members: DataFrame, threshold: float) -> DataFrame:
    """Members connected by likely links, with their ``group``; those without any are left out.

    ``members`` has ``id``, ``n_shingles``, ``bands`` and ``planes``.
    """
    groups = connected_components(likely_links(members, threshold))
    groups = groups.union(groups.select("component", "component").distinct()).toDF("id", "group")
    return members.select("id", "n_shingles", "planes").dropDuplicates(["id"]).join(groups, "id")


def likely_links(members: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` that connect members of a bucket whose packed bits may reach the threshold.

    Every member is compared with the first one of each of its buckets, once
    however many buckets they share; near copies of each other are all
    connected by that. Only members unlike it are compared with the rest of
    their bucket.
    """
    minima = band_count(threshold) * BAND_ROWS
    prints = members.select("id", "n_shingles", "planes")
    banded = members.select("id", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").select("band", "first"))
    pairs = (banded.join(shared, "band").repartition("id").groupBy("id", "first")
             .agg(F.collect_set("band").alias("bands")))
    firsts = prints.toDF("first", "first_size", "first_planes")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes, others = (batch.column(c).to_numpy() for c in ("n_shingles", "first_size"))
                own, first = (_stacked(batch.column(c).to_pylist()) for c in ("planes", "first_planes"))
                alike = may_reach(sizes, own, others, first, threshold, minima)
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(alike)],
                                                 names=["id", "first", "bands", "alike"])

    seen = (pairs.join(prints, "id").join(firsts, "first")
            .select("id", "first", "bands", "n_shingles", "planes", "first_size", "first_planes")
            .mapInArrow(compared, "id long, first long, bands array<long>, alike boolean").checkpoint())
    placed = seen.select("id", "alike", F.explode("bands").alias("band"))
    mixed_buckets = (placed.groupBy("band").agg(F.count("id").alias("n"), F.count_if(~F.col("alike")).alias("unlike"))
                     .where("n > 2 and unlike > 0")
                     .select("band", F.ceil(F.col("n") / TILE_PRINTS).cast("int").alias("tiles")))
    units = (placed.join(mixed_buckets, "band").join(prints, "id")
             .withColumn("tile", F.pmod(F.hash("id"), "tiles"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select(F.xxhash64("band", F.least("tile", "with"), F.greatest("tile", "with")).alias("unit"),
                     "id", "n_shingles", "planes", "alike", "tile"))

    def in_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _units(batches):
            links = _likely_links_of_unit(rows, threshold, minima)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])

    rest = units.repartition("unit").sortWithinPartitions("unit").mapInArrow(in_units, "a long, b long")
    return seen.where("alike and id != first").select(F.col("id").alias("a"), F.col("first").alias("b")).union(rest)


def _stacked(planes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)


def _slack(threshold: float, minima: int) -> float:
    """How far an estimate may fall short of a pair's similarity at the threshold."""
    chance = 2.0 ** -BITS
    agree = threshold * (1 - chance) + chance
    return ESTIMATE_SLACK * math.sqrt(agree * (1 - agree) / minima) / (1 - chance)


def may_reach(sizes: np.ndarray, planes: np.ndarray, size: np.ndarray, one: np.ndarray, threshold: float,
              minima: int) -> np.ndarray:
    """Whether set sizes and packed bits leave room for a similarity at the threshold."""
    fits = np.minimum(sizes, size) * 10_000 >= round(threshold * 10_000) * np.maximum(sizes, size)
    return fits & (estimated_similarity(planes, one, minima) >= threshold - _slack(threshold, minima))


def _likely_links_of_unit(rows: list[dict], threshold: float, minima: int) -> list[tuple[int, int]]:
    """Enough likely links to connect a unit's members; those like the bucket's first one are connected already."""
    ids, sizes = [row["id"] for row in rows], np.array([row["n_shingles"] for row in rows])
    tiles, planes = np.array([row["tile"] for row in rows]), _stacked([row["planes"] for row in rows])
    alike = np.array([row["alike"] for row in rows])
    across = len(set(tiles.tolist())) > 1
    root = np.where(alike, -1, np.arange(len(rows)))
    links = []
    for i in np.flatnonzero(~alike).tolist():
        others = np.flatnonzero((root != root[i]) & (tiles != tiles[i]) if across else root != root[i])
        if not len(others):
            continue
        for j in others[may_reach(sizes[others], planes[others], sizes[i], planes[i], threshold, minima)].tolist():
            if root[i] != root[j]:
                links.append((ids[i], ids[j]))
                root[root == root[i]] = root[j]
    return links


def confirmed_links(docs: DataFrame, id_col: str, text_col: str, words: int, threshold: float,
                    grouped: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all members of a group whose sets are similar enough."""
    sizes = grouped.groupBy("group").agg(F.count("id").alias("n"), F.sum("n_shingles").alias("s"))
    tiles = F.ceil(F.greatest(F.col("n") / TILE_TEXTS, F.col("s") / TILE_SHINGLES)).cast("int")
    tiled = (grouped.join(sizes.select("group", tiles.alias("tiles")), "group")
             .withColumn("tile", F.pmod(F.hash("id"), "tiles")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    units = (tiled.join(texts, "id")
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select(F.xxhash64("group", F.least("tile", "with"), F.greatest("tile", "with"))
                     .alias("unit"), "id", "planes", "text", "tile"))
    minima = band_count(threshold) * BAND_ROWS

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _units(batches):
            links = _links_of_unit(rows, words, threshold, minima)
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                                 names=["a", "b"])

    return (units.repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(per_partition, "a long, b long"))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one unit at a time, from batches sorted by unit."""
    unit, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row["unit"] != unit:
                yield rows
                rows = []
            unit = row["unit"]
            rows.append(row)
    if rows:
        yield rows


def estimated_similarity(planes: np.ndarray, one: np.ndarray, minima: int) -> np.ndarray:
    """Jaccard similarity of one text to others, corrected for low bits that agree by chance.

    ``planes`` has a row of packed bit planes per text, ``one`` a single row.
    """
    differ = np.bitwise_or.reduce((planes ^ one).reshape(len(planes), BITS, -1), axis=1)
    agree = 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / minima
    chance = 2.0 ** -BITS
    return (agree - chance) / (1 - chance)


def _links_of_unit(rows: list[dict], words: int, threshold: float,
                   minima: int) -> list[tuple[int, int]]:
    """Enough exact links to connect the members of one unit; pairs already connected are skipped."""
    if len(rows) < 2:
        return []
    rows = list({row["id"]: row for row in rows}.values())
    ids = [row["id"] for row in rows]
    tiles = np.array([row["tile"] for row in rows])
    planes = np.array([np.frombuffer(row["planes"], np.uint8) for row in rows])
    sets = [set(shingle_set(row["text"], words).tolist()) for row in rows]
    sizes = np.array([len(s) for s in sets])
    across = len(set(tiles.tolist())) > 1
    slack = _slack(threshold, minima)
    # percentages as integers keep the comparison exact
    needed = round(threshold * 10_000)
    root = np.arange(len(rows))
    links = []
    for i in range(1, len(rows)):
        fits = np.minimum(sizes[:i], sizes[i]) * 10_000 >= needed * np.maximum(sizes[:i], sizes[i])
        fits &= root[:i] != root[i]
        if across:
            fits &= tiles[:i] != tiles[i]
        others = np.flatnonzero(fits)
        if not len(others):
            continue
        likely = estimated_similarity(planes[others], planes[i], minima)
        others, likely = others[likely >= threshold - slack], likely[likely >= threshold - slack]
        for j in others[np.argsort(-likely, kind="stable")].tolist():
            if root[i] == root[j]:
                continue
            common = len(sets[i] & sets[j])
            if common * 10_000 >= needed * (sizes[i] + sizes[j] - common):
                links.append((ids[i], ids[j]))
                root[root == root[i]] = root[j]
    return links
