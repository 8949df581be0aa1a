"""Small per-farm models fitted with aggregate sums (no data leaves the executors)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemflow.functions.dates import in_iso_year, iso_week
from stemflow.operators.rollup import production_rows


def weekly_production(movements: DataFrame, year: int) -> DataFrame:
    """Produced stems per farm and ISO week of one ISO year (farm and stems non-NULL)."""
    rows = production_rows(movements).where(F.col("farm_id").isNotNull()
                                            & F.col("stems").isNotNull()
                                            & in_iso_year("work_date", year))
    return rows.groupBy("farm_id", iso_week("work_date").alias("iso_week")).agg(
        F.sum("stems").alias("stems"))


def linear_trend_forecast(movements: DataFrame, year: int = 2024, train_to: int = 39,
                          predict_from: int = 40, predict_to: int = 52) -> DataFrame:
    """Per-farm least-squares line over training weeks, predicted for the later weeks.

    Slope and intercept come from five sums per farm; farms with fewer than two
    training weeks get no rows.
    """
    weekly = weekly_production(movements, year)
    x = F.col("iso_week").cast("double")
    y = F.col("stems").cast("double")
    fit = (weekly.where(F.col("iso_week").between(1, train_to)).groupBy("farm_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
                F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))
           .where(F.col("n") >= 2))
    slope = ((F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"))
             / (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")))
    fit = fit.select("farm_id", slope.alias("b"), "n", "sx", "sy")
    fit = fit.select("farm_id", "b", ((F.col("sy") - F.col("b") * F.col("sx")) / F.col("n"))
                     .alias("a"))
    weeks = fit.select("farm_id", "a", "b",
                       F.explode(F.sequence(F.lit(predict_from), F.lit(predict_to)))
                       .alias("iso_week"))
    actual = weekly.where(F.col("iso_week").between(predict_from, predict_to))
    out = weeks.join(actual, ["farm_id", "iso_week"], "left")
    return out.select("farm_id", F.col("iso_week").cast("int"),
                      (F.col("a") + F.col("b") * F.col("iso_week")).alias("predicted"),
                      F.col("stems").alias("actual"))


def estimate_bias(estimates: DataFrame, movements: DataFrame, year: int = 2024) -> DataFrame:
    """Per farm, the factor that best scales weekly estimates to weekly production.

    Least-squares slope through the origin over weeks with both values:
    sum(e * p) / sum(e * e), NULL when every estimate is zero.
    """
    e = (estimates.where(F.col("farm_id").isNotNull() & in_iso_year("production_date", year))
         .groupBy("farm_id", iso_week("production_date").alias("iso_week"))
         .agg(F.sum("estimate").alias("e")))
    p = (production_rows(movements).where(F.col("farm_id").isNotNull()
                                          & in_iso_year("work_date", year))
         .groupBy("farm_id", iso_week("work_date").alias("iso_week"))
         .agg(F.sum("stems").alias("p")))
    pairs = e.join(p, ["farm_id", "iso_week"]).where(F.col("e").isNotNull() & F.col("p").isNotNull())
    ed, pd_ = F.col("e").cast("double"), F.col("p").cast("double")
    agg = pairs.groupBy("farm_id").agg(F.count(F.lit(1)).alias("weeks"),
                                       F.sum(ed * pd_).alias("__ep"), F.sum(ed * ed).alias("__ee"))
    return agg.select("farm_id", "weeks",
                      F.when(F.col("__ee") != 0, F.col("__ep") / F.col("__ee")).alias("factor"))
