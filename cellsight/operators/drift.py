"""How far the values that cells report in service lie from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsight.functions.reuse import reuse

#: Ranges that each feature's values are cut into, so that no task sorts a whole feature.
RANGES = 512


def _long(rows: DataFrame, features: list[str], side: str) -> DataFrame:
    """One row per value; NULL and NaN become NULL."""
    values = F.array(*[F.struct(F.lit(name).alias("feature"), F.when(~F.isnan(F.col(name).cast("double")), F.col(name).cast("double")).alias("value"))
                       for name in features])
    return rows.select("series", F.explode(values).alias("each")).select("series", "each.*", F.lit(side).alias("side"))


def feature_drift(train: DataFrame, live: DataFrame, features: list[str], ranges: int = RANGES) -> DataFrame:
    """Count and mean of both sides, and the largest gap between their distributions, per series and feature.

    Equal values are counted together first. Distinct values are then cut into ranges; counts of the
    ranges below (a few rows per feature) and a running count inside each range give the
    shares of either side at every value. A feature may hold any part of all rows.
    """
    both = _long(train, features, "train").unionByName(_long(live, features, "live"))
    counts = reuse(both.groupBy("series", "feature", "value").agg(
        F.count_if(F.col("side") == "train").alias("n_train"), F.count_if(F.col("side") == "live").alias("n_live"))
        .withColumns({name: F.when(F.col("value").isNotNull(), F.col(name)).otherwise(0) for name in ("n_train", "n_live")}))
    key = ["series", "feature"]
    edges = reuse(counts.groupBy(*key).agg(
        F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("edges"),
        F.sum("n_train").alias("all_train"), F.sum("n_live").alias("all_live"),
        *[F.try_divide(F.sum(F.col("value") * F.col(f"n_{side}")), F.sum(f"n_{side}")).alias(f"mean_{side}") for side in ("train", "live")]))
    cut = F.aggregate("edges", F.lit(0), lambda below, edge: below + (edge < F.col("value")).cast("int"))
    placed = reuse(counts.where(F.col("value").isNotNull()).join(edges.select(*key, "edges"), key).select(*key, "value", "n_train", "n_live", cut.alias("range")))
    before = Window.partitionBy(*key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*key, "range").agg(F.sum("n_train").alias("t"), F.sum("n_live").alias("l"))
               .select(*key, "range", F.coalesce(F.sum("t").over(before), F.lit(0)).alias("below_train"),
                       F.coalesce(F.sum("l").over(before), F.lit(0)).alias("below_live")))
    inside = Window.partitionBy(*key, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = (placed.withColumns({"t": F.sum("n_train").over(inside), "l": F.sum("n_live").over(inside)})
              .join(offsets, [*key, "range"]).join(edges.select(*key, "all_train", "all_live"), key))
    gap = F.abs(F.try_divide(F.col("below_train") + F.col("t"), F.col("all_train")) - F.try_divide(F.col("below_live") + F.col("l"), F.col("all_live")))
    return (edges.join(shares.groupBy(*key).agg(F.max(gap).alias("ks")), key, "left")
            .select(*key, F.col("all_train").alias("n_train"), F.col("all_live").alias("n_live"), "mean_train", "mean_live", "ks"))
