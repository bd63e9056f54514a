"""How likely each unit is to break down on a day, judged by its earlier days alone.

A logistic regression learns from how often a unit broke down over all its history, the last month, week and day,
and from how busy it was. A saved model scores later days without training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulkit.functions import epoch_to_date
from haulkit.operators.feeds import with_unit

SIGNS = ["usual", "month", "week", "yesterday", "busy"]


def unit_days(status: DataFrame, start: str, end: str) -> DataFrame:
    """Every day from ``start`` to ``end`` of each unit with an earlier event: ``SIGNS`` from earlier days, and ``outcome``, 1 if
    the unit was down that day, else 0. Repeated events change nothing."""
    seen = with_unit(status.filter("Timestamp is not null")).filter("equipment is not null").groupBy("site", "equipment", epoch_to_date("Timestamp").alias("day")).agg(
        F.max(F.when(F.col("Status") == "Down", 1).otherwise(0)).alias("down"), F.lit(1).alias("active")).filter(F.col("day") <= F.lit(end).cast("date"))
    calendar = seen.groupBy("site", "equipment").agg(F.min("day").alias("first")).select(
        "site", "equipment", F.explode(F.sequence("first", F.lit(end).cast("date"))).alias("day"))
    days = calendar.join(seen, ["site", "equipment", "day"], "left").fillna(0, ["down", "active"])
    # A window holds one row for each day of a unit, however many events it has.
    unit = Window.partitionBy("site", "equipment").orderBy("day")
    mean = lambda c, n: F.avg(c).over(unit.rowsBetween(-n, -1))
    earlier = unit.rowsBetween(Window.unboundedPreceding, -1)
    usual = (F.sum("down").over(earlier) + 2) / (F.count("*").over(earlier) + 10)  # few days say little
    return days.select("site", "equipment", "day", F.col("down").alias("outcome"), usual.alias("usual"), mean("down", 28).alias("month"), mean("down", 7).alias("week"),
                       mean("down", 1).alias("yesterday"), mean("active", 28).alias("busy")).filter((F.col("day") >= F.lit(start).cast("date")) & F.col("month").isNotNull())


def train(days: DataFrame) -> PipelineModel:
    return Pipeline(stages=[StringIndexer(inputCol="site", outputCol="site_index", handleInvalid="keep"), OneHotEncoder(inputCol="site_index", outputCol="site_flags"),
                            VectorAssembler(inputCols=["site_flags", *SIGNS], outputCol="features"),
                            LogisticRegression(labelCol="outcome", regParam=0.01)]).fit(days)


def risk(model: PipelineModel, days: DataFrame) -> DataFrame:
    """``days`` with the ``risk`` of a breakdown, from 0 to 1."""
    return model.transform(days).withColumn("risk", vector_to_array("probability")[1]).select(*days.columns, "risk")


def errors(scored: DataFrame, trained_on: DataFrame) -> DataFrame:
    """Mean squared error at each site, of the risk and of the site's mean outcome in training."""
    usual = trained_on.groupBy("site").agg(F.avg("outcome").alias("_mean"))
    off = lambda c: F.avg(F.pow(F.col("outcome") - F.col(c), 2))
    return scored.join(usual, "site", "left").groupBy("site").agg(
        F.count("*").alias("test_cases"), F.sum("outcome").cast("long").alias("breakdowns"), off("_mean").alias("base_error"), off("risk").alias("error"))
