"""How units spend their time: availability, the cost of idling, and the timeline of each truck's day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulkit.functions import text_to_timestamp
from haulkit.operators.production import HOUR
from haulkit.operators.status import unit_time_model

CATEGORIES = ("operating", "delay", "standby", "down")


def site_availability(status: DataFrame, lists: DataFrame) -> DataFrame:
    """Seconds in each time category, availability and utilisation per unit and day.

    Sites put their status types into categories by themselves; time of other types is ``unmapped``."""
    kinds = lists.filter("ListName = 'time_category' and SubCode = ''").groupBy("site", F.col("Code").alias("status")).agg(
        F.max(F.lower(F.trim("TimeCategory"))).alias("category"))
    days = unit_time_model(status).join(kinds, ["site", "status"], "left")
    known = F.coalesce(F.col("category").isin(*CATEGORIES), F.lit(False))
    seconds = lambda which: F.coalesce(F.sum(F.when(which, F.col("seconds"))), F.lit(0))
    sums = days.groupBy("site", "equipment", "day").agg(*(seconds(F.col("category") == c).alias(f"{c}_seconds") for c in CATEGORIES),
                                                        seconds(~known).alias("unmapped_seconds"))
    usable = F.col("operating_seconds") + F.col("delay_seconds") + F.col("standby_seconds")
    share = lambda part, whole: F.when(whole != 0, part / whole)
    return sums.withColumns({"availability": share(usable, usable + F.col("down_seconds")),
                             "utilisation": share(F.col("operating_seconds"), usable)})


def fleet_idle_cost(availability: DataFrame, units: DataFrame, prices: DataFrame) -> DataFrame:
    """Idle hours and their cost per unit and month.

    ``prices`` has ``unit_type``, ``valid_from`` (a date) and ``price`` per hour; a price holds until the type's next one. A unit
    listed under several types pays the highest. Hours without a price are reported as ``unpriced_hours``."""
    until = F.lead("valid_from").over(Window.partitionBy("unit_type").orderBy("valid_from"))
    kind = F.when(F.col("unit_class") == "auxiliary", F.col("Unit")).otherwise(F.col("UnitType"))
    rates = units.select(F.col("site").alias("_site"), F.col("FieldId").alias("_unit"), kind.alias("unit_type")).distinct().join(
        prices.withColumn("until", until), "unit_type")
    idle = availability.select("site", "equipment", "day", ((F.col("delay_seconds") + F.col("standby_seconds")) / 3600).alias("hours")).filter("hours > 0")
    priced = idle.join(rates, (F.col("site") == F.col("_site")) & (F.col("equipment") == F.col("_unit")) & (F.col("day") >= F.col("valid_from"))
                       & (F.col("until").isNull() | (F.col("day") < F.col("until"))), "left").groupBy("site", "equipment", "day", "hours").agg(F.max("price").alias("price"))
    return priced.groupBy("site", "equipment", F.trunc("day", "month").alias("month")).agg(
        F.sum("hours").alias("idle_hours"), F.coalesce(F.sum(F.col("hours") * F.col("price")), F.lit(0.0)).alias("idle_cost"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("hours"))), F.lit(0.0)).alias("unpriced_hours"))


#: What a truck can be doing. Where records overlap, the first one counts.
ACTIVITIES = ("Down", "Delay", "Standby", "Spare", "dumping", "dump_queue", "hauling", "loading", "shovel_queue", "returning", "Ready")


def _intervals(loads: DataFrame, dumps: DataFrame, status: DataFrame) -> DataFrame:
    """``(site, truck, activity, a, b)`` of all records, from ``a`` to ``b`` in microseconds."""
    at = lambda name: F.unix_micros(text_to_timestamp(name))
    part = lambda name, a, b: F.struct(F.lit(name).alias("activity"), a.alias("a"), b.alias("b"))
    arrival = at("ArriveTimestamp")
    of_dumps = dumps.select("site", F.col("Truck").alias("truck"), F.inline(F.array(
        part("dumping", at("DumpingTimestamp"), at("EmptyTimestamp")), part("dump_queue", arrival, at("DumpingTimestamp")),
        part("hauling", arrival - (F.col("FullTravelDuration") * 1_000_000).cast("long"), arrival))))
    of_loads = loads.select("site", F.col("Truck").alias("truck"), F.inline(F.array(
        part("loading", at("LoadingTimestamp"), at("FullTimestamp")), part("shovel_queue", arrival, at("LoadingTimestamp")),
        part("returning", at("AssignTimestamp"), arrival))))
    trucks = loads.select("site", "Truck").union(dumps.select("site", "Truck")).distinct().toDF("site", "truck")
    begin = F.col("Timestamp") * 1_000_000
    states = status.filter(F.col("Status").isin(*ACTIVITIES[:4], ACTIVITIES[-1])).select(
        "site", F.col("Eqmt").alias("truck"), F.col("Status").alias("activity"), begin.alias("a"), (begin + F.col("Duration") * 1_000_000).alias("b"))
    return of_dumps.union(of_loads).union(states.join(trucks, ["site", "truck"], "left_semi")).filter("truck is not null and b > a")


def truck_day_activities(loads: DataFrame, dumps: DataFrame, status: DataFrame) -> DataFrame:
    """Seconds of each activity per truck and UTC day; every moment counts once, and a day with any record adds up to 86,400.

    A sweep over the starts and ends of all records, with a count of open records for each activity. Records
    are cut at full hours, so that no truck's history gathers in one task. Repeated rows open and close
    together and change nothing."""
    key = ["site", "truck", "hour"]
    hours = F.sequence(F.floor(F.col("a") / HOUR), F.floor((F.col("b") - 1) / HOUR))
    cut = _intervals(loads, dumps, status).withColumn("hour", F.explode(hours))
    starts, ends = F.greatest("a", F.col("hour") * HOUR), F.least("b", (F.col("hour") + 1) * HOUR)
    moves = cut.select(*key, "activity", F.inline(F.array(F.struct(starts.alias("t"), F.lit(1).alias("n")), F.struct(ends.alias("t"), F.lit(-1).alias("n")))))
    steps = moves.groupBy(*key, "t").agg(*(F.sum(F.when(F.col("activity") == a, F.col("n")).otherwise(0)).alias(a) for a in ACTIVITIES))
    sweep = Window.partitionBy(*key).orderBy("t")
    first = F.coalesce(*(F.when(F.sum(a).over(sweep) > 0, F.lit(a)) for a in ACTIVITIES))
    spans = steps.select(*key, first.alias("activity"), (F.lead("t").over(sweep) - F.col("t")).alias("length")).filter("activity is not null")
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    days = spans.groupBy("site", "truck", day.alias("day")).agg(*(F.sum(F.when(F.col("activity") == a, F.col("length")).otherwise(0)).alias(a) for a in ACTIVITIES))
    rest = F.lit(24 * HOUR) - reduce(lambda x, y: x + y, (F.col(a) for a in ACTIVITIES))
    named = F.array(*(F.struct(F.lit(a).alias("activity"), (v / 1e6).alias("seconds")) for a, v in [*((a, F.col(a)) for a in ACTIVITIES), ("unrecorded", rest)]))
    return days.select("site", "truck", "day", F.inline(named)).filter("seconds > 0")
