"""A payload model: predicts a load's tonnes from its site, truck size,
truck, shovel, material and loading location.

The model is a chain of shrunken group means (empirical Bayes backfitting):
start from the site mean, then for each grouping in turn add the group's
mean residual, shrunk towards zero by ``n / (n + k)`` so that small groups
move the prediction little. Every step is one aggregation over the training
rows and one join of the (small) per-group table back to the rows, so the
fit is fully distributed and needs no driver-side data; each step's
training predictions are checkpointed, so no step is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.operators.feeds import unique_events
from haulkit.settings import checkpoint_root

FEATURE_GROUPS = [
    ["TruckSize"],
    ["Truck"],
    ["Excav", "MaterialType"],
    ["LoadLocation"],
]


def _null_safe_join(rows: DataFrame, effects: DataFrame, keys: list[str]) -> DataFrame:
    renamed = effects.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_effect")
    cond = None
    for i, k in enumerate(keys):
        c = rows[k].eqNullSafe(renamed[f"_k{i}"])
        cond = c if cond is None else cond & c
    return rows.join(renamed, cond, "left").drop(*[f"_k{i}" for i in range(len(keys))])


def fit_predict(train: DataFrame, score: DataFrame, shrink: float = 20.0,
                groups: list[list[str]] = FEATURE_GROUPS) -> DataFrame:
    """Fits on ``train`` (which has ``Tons``) and adds ``prediction`` to ``score``."""
    # Each step's training predictions are checkpointed: the next step reads
    # them once instead of recomputing every earlier step (the plan would
    # otherwise grow with every grouping).
    base = train.groupBy("site").agg(F.avg("Tons").alias("_effect")).checkpoint()
    train = _null_safe_join(train, base, ["site"]).withColumnRenamed("_effect", "_pred")
    train = train.checkpoint()
    score = _null_safe_join(score, base, ["site"]).withColumnRenamed("_effect", "_pred")
    for cols in groups:
        keys = ["site", *cols]
        effect = (train.groupBy(*keys)
                  .agg(F.sum(F.col("Tons") - F.col("_pred")).alias("_r"),
                       F.count(F.lit(1)).alias("_n"))
                  .select(*keys, (F.col("_r") / (F.col("_n") + F.lit(shrink))).alias("_effect"))
                  .checkpoint())
        train = _null_safe_join(train, effect, keys).withColumn(
            "_pred", F.col("_pred") + F.coalesce("_effect", F.lit(0.0))).drop("_effect").checkpoint()
        score = _null_safe_join(score, effect, keys).withColumn(
            "_pred", F.col("_pred") + F.coalesce("_effect", F.lit(0.0))).drop("_effect")
    return score.withColumnRenamed("_pred", "prediction")


def payload_model(loads: DataFrame, holdout_mod: int = 10) -> DataFrame:
    """Held-out error of the payload model against the site-mean baseline.

    Loads with ``Id mod holdout_mod = 0`` are the test rows. Returns one row
    per site with test rows: ``test_rows, baseline_rmse, rmse``.
    """
    checkpoint_root(loads.sparkSession)
    rows = unique_events(loads).filter(F.col("Tons").isNotNull()).select(
        "site", "Id", "Tons", *sorted({c for g in FEATURE_GROUPS for c in g})).checkpoint()
    test_flag = (F.col("Id") % holdout_mod) == 0
    train, test = rows.filter(~test_flag), rows.filter(test_flag)
    scored = fit_predict(train, test)
    mean = train.groupBy(F.col("site").alias("_ms")).agg(F.avg("Tons").alias("_mean"))
    scored = scored.join(mean, scored["site"] == mean["_ms"], "left")
    err = (F.col("Tons") - F.col("prediction"))
    base_err = (F.col("Tons") - F.col("_mean"))
    return scored.groupBy("site").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse"),
        F.sqrt(F.avg(err * err)).alias("rmse"))
