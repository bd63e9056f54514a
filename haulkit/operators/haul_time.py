"""How long a loaded truck will travel, predicted when it leaves the shovel.

Boosted regression trees learn by which factor hauls differ from the dispatch system's own
estimate. They see what is known when loading ends: the estimate, distances, load, time of
day and site. Spark fits them on the executors. A saved model scores new hauls without training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.functions import text_to_timestamp
from haulkit.operators.feeds import unique_events

NUMBERS = ["estimate", "TotalDistance", "EquivalentFlatHaulDistance", "Tons", "TruckSize", "IsOre", "hour"]


def hauls(dumps: DataFrame, loads: DataFrame) -> DataFrame:
    """One row for each dump, with what was known when its load was full: ``estimate`` and ``NUMBERS``; and what
    came out later: ``seconds`` travelled and the time of ``dumping``, both NULL for trucks on their way."""
    # An id that stands for several loads gives the latest hour, so that no dump is counted twice.
    full = unique_events(loads).groupBy("site", F.col("Id").alias("LoadId")).agg(F.max(F.hour(text_to_timestamp("FullTimestamp"))).alias("hour"))
    return unique_events(dumps).select(
        "site", "LoadId", F.col("ExpectedFullTravelDuration").cast("double").alias("estimate"), F.col("FullTravelDuration").cast("double").alias("seconds"),
        text_to_timestamp("DumpingTimestamp").alias("dumping"), *NUMBERS[1:-1]).join(full, ["site", "LoadId"], "left")


def _features(rows: DataFrame) -> DataFrame:
    return rows.withColumns({f"{c}_known": F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in NUMBERS})


def train(rows: DataFrame, seed: int = 1) -> PipelineModel:
    """Fits the model on finished ``hauls``; those without a positive estimate or travel time are left out."""
    factor = F.col("seconds") / F.col("estimate")
    steps = [StringIndexer(inputCol="site", outputCol="site_index", handleInvalid="keep"),
             VectorAssembler(inputCols=["site_index", *(f"{c}_known" for c in NUMBERS)], outputCol="features"),
             GBTRegressor(labelCol="factor", lossType="absolute", maxIter=15, maxDepth=4, stepSize=0.2, minInstancesPerNode=50, subsamplingRate=0.8, seed=seed)]
    return Pipeline(stages=steps).fit(_features(rows.filter("estimate > 0 and seconds > 0").withColumn("factor", factor)))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``predicted`` seconds."""
    return model.transform(_features(rows)).withColumn("predicted", F.col("estimate") * F.col("prediction")).select(*rows.columns, "predicted")


def errors(scored: DataFrame) -> DataFrame:
    """Mean absolute error of the estimate and of the model at each site."""
    off = lambda c: F.avg(F.abs(F.col(c) - F.col("seconds")))
    return scored.groupBy("site").agg(F.count("*").alias("test_rows"), off("estimate").alias("estimate_mae"), off("predicted").alias("mae"))
