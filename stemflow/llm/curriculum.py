"""A training curriculum that mixes sources to weights which change over time.

Each source has a weight schedule. Its integral decides how many words the
mix takes from the source; inverting its running integral tells when in
training each of those words is due. Documents enter in an order drawn by
hash, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stemflow.session import work_root

# Weight at the start and at the end of training, linear in between. Sources in
# name order take the schedules in turn; the mean weights are 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
MAX_REPEATS = 3         # how often the mix may take a document
SUMMED_TOGETHER = 1_000  # documents of a source whose sizes one task adds up in order, about


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; null counts 0."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.coalesce(F.when(text.isNotNull(), F.size(words)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedules: tuple = SCHEDULES,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's schedule and ``target``, the words to take from it.

    ``sizes`` has one row per source: ``source``, ``source_size``. All targets
    together equal all sizes. A target stops at ``max_repeats`` times its
    source's size and the rest is shared by weight among the others. The level
    at which this comes out even is the highest share per weight found when
    sources are capped one after the other, the soonest exhausted first.
    """
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1,
                  F.lit(len(schedules)))
    pairs = F.array(*[F.struct(F.lit(float(a)).alias("first"), F.lit(float(b)).alias("last"))
                      for a, b in schedules])
    scheduled = (sizes.withColumn("schedule", F.element_at(pairs, turn.cast("int") + 1))
                 .withColumn("weight", (F.col("schedule.first") + F.col("schedule.last")) / 2)
                 .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))))
    soonest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    levelled = (scheduled.withColumn("total", F.sum("source_size").over(everything))
                .withColumn("share", (F.col("total") - capped) / weights)
                .withColumn("level", F.max("share").over(everything)))
    return levelled.select("source", "source_size", "schedule",
                           F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def due(share: Column, schedule: Column) -> Column:
    """When, from 0 to 1, a source's linear schedule has asked for ``share`` of its target."""
    first, last = schedule["first"], schedule["last"]
    root = F.sqrt(first * first + (last * last - first * first) * share)
    return share * (first + last) / (first + root)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", schedules: tuple = SCHEDULES,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per input row, sorted by when training first reaches it.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target`` (both of
    its source), ``taken`` (words the mix takes of it, repeats counted) and
    ``positions`` (from 0 to 1, when each copy is due). A source is passed
    through in full before it repeats; only the last document it gives may be
    taken in part, so each source meets its target to a word.

    Null and blank texts have size 0 and are not taken; a null source is a
    source of its own, last in order. Rows repeated in the input count as
    often as they occur. Other columns are ignored, whatever their names; an
    empty table gives an empty result.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    work_root(docs.sparkSession)
    sized = sized.withColumn("draw", F.xxhash64(F.col("id").cast("string"), "size")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("documents"))
    targets = source_targets(sources.select("source", "source_size"), schedules, max_repeats)
    facts = (targets.join(sources.select(F.col("source").alias("name"), "documents"),
                          F.col("source").eqNullSafe(F.col("name"))).drop("source"))

    # The draw is cut into stretches of bounded size: sizes add up within each, stretches per source.
    stretches = F.ceil(F.col("documents") / SUMMED_TOGETHER)
    place = F.pmod("draw", F.lit(1 << 31))
    known = (sized.join(facts, F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("stretch", F.floor(place * stretches / F.lit(float(1 << 31)))))
    inside = (Window.partitionBy("source", "stretch").orderBy(place, "draw", "id")
              .rowsBetween(Window.unboundedPreceding, -1))
    across = Window.partitionBy("at").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (known.groupBy(F.col("source").alias("at"), F.col("stretch").alias("part"))
               .agg(F.sum("size").alias("words"))
               .select("at", "part", F.coalesce(F.sum("words").over(across), F.lit(0)).alias("offset")))
    summed = (known.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("at")) & (F.col("stretch") == F.col("part")))
              .withColumn("before", F.col("offset") + F.col("within")))

    owed = F.round("target").cast("long")
    starts = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                         lambda k: F.col("before") + k * F.col("source_size"))
    taken = F.aggregate(starts, F.lit(0).cast("long"), lambda total, start: total + F.greatest(
        F.lit(0).cast("long"), F.least(F.col("size"), owed - start)))
    positions = F.transform(F.filter(starts, lambda start: (start < owed) & (F.col("size") > 0)),
                            lambda start: due(start / owed, F.col("schedule")))
    return (summed.select(F.col("id").alias(id_col), "size", "source_size", "target",
                          taken.alias("taken"), positions.alias("positions"))
            .orderBy(F.element_at(F.when(F.size("positions") > 0, F.col("positions")), 1).asc_nulls_last(),
                     id_col))


def whole_copies(mixed: DataFrame) -> Column:
    """How many whole copies come closest to the words taken of a document."""
    return F.coalesce(F.when(mixed["size"] > 0, F.round(mixed["taken"] / mixed["size"])), F.lit(0)).cast("int")
