"""Lookups: validated parents, enrichment joins, one representative per key.

No join is hinted: Spark broadcasts a side only below its byte limit, as known
from the files or, under adaptive execution, from the finished shuffle, and
splits skewed partitions otherwise (one farm can hold a large share of the rows).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_condition(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]],
                   null_safe: bool) -> Column:
    conds = [(left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk])
             for lk, rk in pairs]
    return reduce(lambda a, b: a & b, conds)


def enrich(left: DataFrame, right: DataFrame, on: list[tuple[str, str]] | list[str],
           take: dict[str, str], null_safe: bool = True, how: str = "left") -> DataFrame:
    """Left-join ``right`` on differently named keys and add only ``take`` columns.

    ``take`` maps right-side column to output name. The right side is aliased
    internally so names that differ only by case never collide.
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in on]
    renamed = right.select(*[F.col(rk).alias(f"__r{i}") for i, (_, rk) in enumerate(pairs)],
                           *[F.col(src).alias(f"__t_{dst}") for src, dst in take.items()])
    r_pairs = [(lk, f"__r{i}") for i, (lk, _) in enumerate(pairs)]
    joined = left.join(renamed, _key_condition(left, renamed, r_pairs, null_safe), how)
    return (joined.drop(*[rk for _, rk in r_pairs])
            .withColumnsRenamed({f"__t_{dst}": dst for dst in take.values()}))


def validated_parent(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                     out: str | None = None) -> DataFrame:
    """Replace ``child_key`` by the parent's key when the parent exists, else NULL.

    Plain equality: a NULL key matches nothing.
    """
    out = out or child_key
    parent_keys = parent.select(F.col(parent_key).alias("__pk")).distinct()
    joined = enrich(child, parent_keys, [(child_key, "__pk")], {"__pk": "__valid"},
                    null_safe=False)
    return joined.drop(*([child_key] if out == child_key else [])).withColumnRenamed("__valid", out)


def farm_companies(farms: DataFrame, companies: DataFrame) -> DataFrame:
    """Farms with their company id kept only when the company exists: (farm_id, farm_name, company_id)."""
    return validated_parent(farms.select("farm_id", "farm_name", "company_id"), "company_id",
                            companies, "company_id").select("farm_id", "farm_name", "company_id")


def latest_per_key(df: DataFrame, key: str, value: str, out: str | None = None) -> DataFrame:
    """One row per key (NULL key included) with the largest value: the representative entry."""
    return df.groupBy(key).agg(F.max(value).alias(out or value))


def attach_largest(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
                   value: str, out: str) -> DataFrame:
    """Attach the largest ``value`` of ``right`` per key, NULL matching NULL; never multiplies rows."""
    rep = latest_per_key(right, right_key, value, out)
    return enrich(left, rep, [(left_key, right_key)], {out: out}, null_safe=True)


def semi_join(df: DataFrame, keys: DataFrame, df_key: str, keys_key: str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (plain equality); never duplicates a row."""
    k = keys.select(F.col(keys_key).alias("__k")).distinct()
    return df.join(k, df[df_key] == k["__k"], "left_semi")


def reconcile(used: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Tag every key of either side: 'both', 'used_only' or 'master_only'.

    ``used`` must carry ``key`` and ``used_rows``; ``master`` carries ``key``.
    """
    m = master.select(F.col(key).alias(key)).distinct().withColumn("__in_master", F.lit(True))
    u = used.withColumn("__in_used", F.lit(True))
    joined = u.join(m, key, "full_outer")
    status = (F.when(F.col("__in_used") & F.col("__in_master"), F.lit("both"))
              .when(F.col("__in_used"), F.lit("used_only"))
              .otherwise(F.lit("master_only")))
    return joined.select(F.col(key), status.alias("status"),
                         F.coalesce(F.col("used_rows"), F.lit(0)).cast("bigint").alias("used_rows"))
