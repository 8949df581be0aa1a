"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows of a group are leaves in the order of their ids. A node is labelled with
the half-open interval of leaf ranks it covers, so no tree has to be walked:
a node's parent is found by a join on tree, level and the interval's bucket,
confirmed by containment, and the siblings are what the parent covers besides
the node itself. The groups' own digests are the leaves of one more tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemflow.operators.row_ids import number_rows
from stemflow.session import work_root

FANOUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

PATH = "array<struct<left:string,right:string>>"   # siblings' digests at each level, from the node up


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values in order, each after its length in bytes; a null differs from every value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings' digests, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.left, step.right)), ""), 256)


def _joined(children: Column) -> Column:
    return F.array_join(F.transform(children, lambda child: child.digest), "")


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Inner nodes with their children, one table for each level above the leaves.

    ``leaves`` holds ``tree``, ``n`` (leaves of the tree), ``low``, ``high``
    and ``digest``. A tree ends at the level where one node covers all of it.
    """
    most = leaves.agg(F.max("n")).first()[0] or 0
    levels, nodes, covered = [], leaves, 1
    while covered < most:
        children = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
        nodes = (nodes.where(F.col("n") > covered)
                 .groupBy("tree", "n", F.expr(f"low div {covered * fanout}").alias("bucket"))
                 .agg(children.alias("children"))
                 .select("tree", "n", "bucket", F.element_at("children", 1).low.alias("low"),
                         F.element_at("children", -1).high.alias("high"), "children",
                         F.sha2(_joined(F.col("children")), 256).alias("digest"))
                 .checkpoint())
        levels.append(nodes)
        covered *= fanout
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The node that covers its whole tree, for every tree."""
    columns, whole = ["tree", "n", "digest"], "low = 0 and high = n"
    tops = leaves.where(whole).select(*columns)
    for nodes in levels:
        tops = tops.union(nodes.where(whole).select(*columns))
    return tops


def _proved(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with their proof, and with what ``tops`` says ``above`` their tree.

    Goes down from the tops (``tree``, ``n``, ``proof``, ``above``): at each
    level a node meets the parent that contains it, and a tree's top node its
    row of ``tops``, which lists no family. A key never holds more than
    ``fanout`` nodes.
    """
    proved, covered = None, fanout ** len(levels)
    for nodes in [*reversed(levels), leaves]:
        parents = tops.where((F.col("n") <= covered) & (F.col("n") > covered // fanout)).selectExpr(
            "tree as of", "0L as slot", "0L as from", "n as to",
            "cast(null as array<struct<low:long,high:long,digest:string>>) as family", "proof as path", "above")
        if proved is not None:
            parents = parents.union(proved.selectExpr("tree", "bucket", "low", "high", "children", "proof", "above"))
        contained = F.expr(f"tree = of and low div {covered * fanout} = slot and from <= low and high <= to")
        left = _joined(F.filter("family", lambda node: node.high <= F.col("low")))
        right = _joined(F.filter("family", lambda node: node.low >= F.col("high")))
        step = F.array(F.struct(left.alias("left"), right.alias("right")))
        proof = F.when(F.col("family").isNull(), F.col("path")).otherwise(F.concat(step, "path"))
        proved = nodes.join(parents, contained).select(*nodes.columns, proof.alias("proof"), "above")
        covered //= fanout
    return proved


def merkle_manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "source",
                    columns: Sequence[str] = COLUMNS, carried: Sequence[str] = (),
                    fanout: int = FANOUT) -> DataFrame:
    """One row per row of ``docs`` with its digest, its proof, and the digests of its group and of all.

    A group's rows are leaves in ascending ``id_col``; while several nodes
    remain, each run of ``fanout`` consecutive ones is hashed into one. The
    groups' digests, in ascending ``group_col`` (by bytes), make up a tree of
    the same kind, whose top is ``root``. ``folded(digest, proof)`` gives
    ``root`` for an unchanged row and anything else for a changed one. Returns
    ``id_col``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``carried``.

    Nulls come first in either order and have their own digests. Rows that
    share an id follow each other by digest; repeated rows are leaves of their
    own. An empty table gives an empty result. Other columns are ignored.
    """
    work_root(docs.sparkSession)
    rows = docs.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"),
                       row_digest(*[F.col(c) for c in columns]).alias("digest"),
                       F.struct(F.lit(0).alias("_"), *carried).alias("kept")).checkpoint()
    ranked = number_rows(rows, ["group"], ["id", "digest"], id_col="place")
    groups = number_rows(ranked.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")),
                         ["group"], [], id_col="tree").checkpoint()
    low = F.col("place") - F.col("first")
    leaves = (ranked.join(groups.withColumnRenamed("group", "its_group"), F.col("group").eqNullSafe(F.col("its_group")))
              .select("tree", "n", low.alias("low"), (low + 1).alias("high"), "digest", "id", "kept").checkpoint())
    levels = _levels(leaves, fanout)

    all_groups = F.lit(groups.count()).cast("long")
    subroots = _tops(leaves, levels).select(
        F.lit(0).cast("long").alias("tree"), all_groups.alias("n"), (F.col("tree") - 1).alias("low"),
        F.col("tree").alias("high"), "digest", F.col("n").alias("size")).checkpoint()
    upper = _levels(subroots, fanout)
    root = _tops(subroots, upper).select("tree", "n", F.array().cast(PATH).alias("proof"),
                                         F.struct(F.col("digest").alias("root")).alias("above"))
    tops = _proved(subroots, upper, root, fanout).select(
        F.col("high").alias("tree"), F.col("size").alias("n"), "proof",
        F.struct(F.col("digest").alias("subroot"), "above.root").alias("above"))
    return _proved(leaves, levels, tops, fanout).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "above.subroot", "above.root", "proof",
        *[F.col("kept")[name].alias(name) for name in carried])
