"""Production reporting over truck loads, dumps and bucket passes.

All operators count an event once however often it was delivered, then
aggregate with Spark's two-phase (partial, then final) aggregation, so a
busy group never ships its raw rows through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulkit.functions import ntz_epoch_seconds, parse_time_text, seconds_between, site_label, text_to_timestamp
from haulkit.operators.feeds import unique_events


def haul_cycles(loads: DataFrame, dumps: DataFrame) -> DataFrame:
    """Every load paired with the dump(s) of that load, and the stages of the
    haul cycle in whole seconds (negative allowed, NULL on unreadable times).
    A load without a dump gives one row with NULL dump columns."""
    l = unique_events(loads).select(
        "site", F.col("Id").alias("load_id"), F.col("Truck").alias("truck"),
        F.col("Excav").alias("excavator"), F.col("Tons").alias("tons"),
        "FullTimestamp", "AssignTimestamp")
    d = unique_events(dumps).select(
        F.col("site").alias("_dsite"), F.col("LoadId").alias("_load"),
        F.col("Id").alias("dump_id"), "DumpingTimestamp", "EmptyTimestamp")
    j = l.join(d, (l["site"] == d["_dsite"]) & (l["load_id"] == d["_load"]), "left")
    return j.select(
        "site", "load_id", "dump_id", "truck", "excavator", "tons",
        text_to_timestamp("FullTimestamp").alias("full_time"),
        text_to_timestamp("DumpingTimestamp").alias("dump_time"),
        seconds_between("FullTimestamp", "DumpingTimestamp").alias("full_haul_seconds"),
        seconds_between("AssignTimestamp", "EmptyTimestamp").alias("cycle_seconds"),
    )


def shift_production(loads: DataFrame) -> DataFrame:
    """Loads and tonnes per site, shift and ore flag (NULLs group together)."""
    return (unique_events(loads)
            .groupBy("site", F.col("ShiftId").alias("shift_id"), F.col("IsOre").alias("is_ore"))
            .agg(F.count(F.lit(1)).alias("loads"), F.sum("Tons").alias("tons"),
                 F.sum("Tonnage").alias("tonnage")))


def shovel_productivity(loads: DataFrame) -> DataFrame:
    """Loads, tonnes and tonnes per loading hour of each shovel per day."""
    day = F.to_date(parse_time_text("FullTimestamp"))
    g = (unique_events(loads).withColumn("day", day).filter(F.col("day").isNotNull())
         .groupBy("site", F.col("Excav").alias("excavator"), "day")
         .agg(F.count(F.lit(1)).alias("loads"), F.sum("Tons").alias("tons"),
              F.sum("LoadingTime").alias("loading_seconds")))
    rate = F.when(F.col("loading_seconds") != 0,
                  F.col("tons") / (F.col("loading_seconds") / F.lit(3600.0)))
    return g.withColumn("tons_per_loading_hour", rate)


def operator_ranking(loads: DataFrame) -> DataFrame:
    """Truck operators ranked per site and month by tonnes; ties share a rank."""
    month = F.date_format(parse_time_text("FullTimestamp"), "yyyy-MM")
    g = (unique_events(loads).withColumn("month", month)
         .filter(F.col("month").isNotNull() & F.col("TruckOperId").isNotNull())
         .groupBy("site", "month", F.col("TruckOperId").alias("operator_id"))
         .agg(F.coalesce(F.sum(F.col("Tons").cast("decimal(38,9)")), F.lit(0)).alias("_tons"),
              F.count(F.lit(1)).alias("loads")))
    # Tonnes are summed as decimals so that ties do not depend on the order
    # in which partial sums were combined.
    w = Window.partitionBy("site", "month").orderBy(F.col("_tons").desc())
    return g.select("site", "month", "operator_id", F.col("_tons").cast("double").alias("tons"),
                    "loads", F.rank().over(w).cast("int").alias("rank"))


def crew_comparison(loads: DataFrame) -> DataFrame:
    """Queue time and payload per crew of each site."""
    return (unique_events(loads)
            .groupBy("site", F.col("Crew").alias("crew"))
            .agg(F.count(F.lit(1)).alias("loads"),
                 F.avg("QueueTime").alias("avg_queue_seconds"),
                 F.avg("Tons").alias("avg_tons")))


def truck_haul_distance(loads: DataFrame) -> DataFrame:
    """Distance and tonne-kilometres per truck and shift."""
    return (unique_events(loads)
            .groupBy("site", F.col("Truck").alias("truck"), F.col("ShiftId").alias("shift_id"))
            .agg(F.count(F.lit(1)).alias("loads"),
                 (F.sum("TotalDistance") / F.lit(1000.0)).alias("km"),
                 F.coalesce(F.sum(F.col("Tons") * F.col("TotalDistance")) / F.lit(1000.0),
                            F.lit(0.0)).alias("tonne_km")))


def daily_material_movement(loads: DataFrame) -> DataFrame:
    """Ore and waste tonnes per site and day, with a trailing seven-day total.

    The seven-day window runs over the daily totals (one row per site, day
    and flag), never over raw loads.
    """
    day = F.to_date(parse_time_text("FullTimestamp"))
    daily = (unique_events(loads).withColumn("day", day)
             .filter(F.col("day").isNotNull() & F.col("IsOre").isNotNull())
             .groupBy("site", "day", F.col("IsOre").alias("is_ore"))
             .agg(F.coalesce(F.sum("Tons"), F.lit(0.0)).alias("tons")))
    w = (Window.partitionBy("site", "is_ore")
         .orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return daily.withColumn("tons_7d", F.sum("tons").over(w))


def queue_by_shovel_hour(loads: DataFrame) -> DataFrame:
    """Truck queue time at each shovel by hour of day of arrival."""
    hour = F.hour(parse_time_text("ArriveTimestamp"))
    return (unique_events(loads).withColumn("hour", hour)
            .filter(F.col("hour").isNotNull() & F.col("QueueTime").isNotNull())
            .groupBy("site", F.col("Excav").alias("excavator"), "hour")
            .agg(F.count(F.lit(1)).alias("loads"),
                 F.avg("QueueTime").alias("avg_queue_seconds"),
                 F.max("QueueTime").alias("max_queue_seconds")))


def overloaded_loads(loads: DataFrame, ratio: float = 1.10) -> DataFrame:
    """Loads heavier than ``ratio`` times the truck's nominal size."""
    l = unique_events(loads)
    keep = (F.col("Tons").isNotNull() & F.col("TruckSize").isNotNull()
            & (F.col("TruckSize") > 0) & (F.col("Tons") > F.lit(ratio) * F.col("TruckSize")))
    return l.filter(keep).select(
        "site", F.col("Id").alias("load_id"), F.col("Truck").alias("truck"),
        F.col("Tons").alias("tons"), F.col("TruckSize").alias("truck_size"),
        (F.col("Tons") / F.col("TruckSize")).alias("load_ratio"))


def bucket_passes(buckets: DataFrame, passes: int = 12) -> DataFrame:
    """One row per bucket pass of each shovel load (the wide bucket columns
    unpivoted); passes with neither weight nor time give no row."""
    b = unique_events(buckets)
    arr = F.array(*[
        F.struct(F.lit(k).alias("pass"), F.col(f"Buckettons{k}").cast("int").alias("tons"),
                 F.col(f"Buckettime{k}").alias("pass_time"))
        for k in range(1, passes + 1)])
    out = b.select("site", F.col("Id").alias("load_id"), F.col("Excav").alias("excavator"),
                   F.inline(arr))
    return out.filter(F.col("tons").isNotNull() | F.col("pass_time").isNotNull())


def cycle_time_values(loads: DataFrame, dumps: DataFrame) -> DataFrame:
    """Whole seconds from a load's assignment to its dump's empty time, for
    each load and dump of that load where both times are readable."""
    l = unique_events(loads).select("site", "Id", "AssignTimestamp")
    d = unique_events(dumps).select(F.col("site").alias("_dsite"), "LoadId", "EmptyTimestamp")
    j = l.join(d, (l["site"] == d["_dsite"]) & (l["Id"] == d["LoadId"]), "inner")
    secs = (ntz_epoch_seconds(parse_time_text("EmptyTimestamp"))
            - ntz_epoch_seconds(parse_time_text("AssignTimestamp")))
    return j.select("site", secs.alias("seconds")).filter(F.col("seconds").isNotNull())


def payload_compliance(loads: DataFrame, over: float = 1.10, limit: float = 1.20,
                       share_allowed: float = 0.10) -> DataFrame:
    """Payload policy per truck: the mean payload ratio (tonnes over nominal
    size), the share of loads above ``over`` and above ``limit`` times the
    nominal size, and whether the truck complies (mean at most 1, at most
    ``share_allowed`` of loads above ``over``, none above ``limit``)."""
    l = unique_events(loads).filter(F.col("Tons").isNotNull() & F.col("TruckSize").isNotNull()
                                    & (F.col("TruckSize") > 0))
    ratio = F.col("Tons") / F.col("TruckSize")
    g = l.groupBy("site", F.col("Truck").alias("truck")).agg(
        F.count(F.lit(1)).alias("loads"), F.avg(ratio).alias("mean_ratio"),
        (F.count_if(ratio > F.lit(over)) / F.count(F.lit(1))).alias("share_over"),
        (F.count_if(ratio > F.lit(limit)) / F.count(F.lit(1))).alias("share_over_limit"))
    ok = ((F.col("mean_ratio") <= F.lit(1.0)) & (F.col("share_over") <= F.lit(share_allowed))
          & (F.col("share_over_limit") == F.lit(0.0)))
    return g.withColumn("compliant", ok)


def material_reconciliation(loads: DataFrame, dumps: DataFrame) -> DataFrame:
    """Tonnes loaded against tonnes dumped per site, day and material.

    Loads count on the day they became full, dumps on the day they were
    dumped. Each side is aggregated first, so only the two small daily
    tables are joined.
    """
    def per_day(df: DataFrame, time_col: str, name: str) -> DataFrame:
        day = F.to_date(parse_time_text(time_col))
        return (unique_events(df).withColumn("day", day).filter(F.col("day").isNotNull())
                .groupBy("site", "day", F.col("MaterialType").alias("material"))
                .agg(F.coalesce(F.sum("Tons"), F.lit(0.0)).alias(name)))

    loaded = per_day(loads, "FullTimestamp", "loaded_tons")
    dumped = per_day(dumps, "DumpingTimestamp", "dumped_tons")
    keys = ["site", "day", "material"]
    j = loaded.join(dumped, [loaded[k].eqNullSafe(dumped[k]) for k in keys], "full")
    out = j.select(*[F.coalesce(loaded[k], dumped[k]).alias(k) for k in keys],
                   F.coalesce(loaded["loaded_tons"], F.lit(0.0)).alias("loaded_tons"),
                   F.coalesce(dumped["dumped_tons"], F.lit(0.0)).alias("dumped_tons"))
    return out.withColumn("difference", F.col("loaded_tons") - F.col("dumped_tons"))


def group_monthly_production(loads: DataFrame, hauls: DataFrame, lists: DataFrame) -> DataFrame:
    """Monthly ore and waste tonnes per site of both fleet systems, and of all
    sites together (site ``ALL``)."""
    dispatch = unique_events(loads).select(
        "site", F.trunc(parse_time_text("LoadingTimestamp").cast("date"), "month").alias("month"),
        F.when(F.col("IsOre") == 1, F.col("Tons")).alias("ore"), F.when(F.col("IsWaste") == 1, F.col("Tons")).alias("waste"))
    kinds = lists.filter("ListName = 'material'").groupBy("site", F.col("Id").alias("MATERIAL_IDENT")).agg(
        F.bool_or(F.col("MAT_ORE_FLAG") == "Y").alias("is_ore"), F.bool_or(F.col("MAT_ORE_FLAG") == "N").alias("is_waste"))
    ore = F.coalesce("is_ore", F.lit(False))
    cycle = hauls.distinct().join(kinds, ["site", "MATERIAL_IDENT"], "left").select(
        "site", F.trunc(F.col("LOAD_START_TIMESTAMP").cast("date"), "month").alias("month"),
        F.when(ore, F.col("QUANTITY_REPORTING")).alias("ore"),
        F.when(~ore & F.col("is_waste"), F.col("QUANTITY_REPORTING")).alias("waste"))
    by_site = dispatch.unionByName(cycle).filter("month IS NOT NULL").groupBy("site", "month").agg(
        F.count(F.lit(1)).alias("loads"), F.coalesce(F.sum("ore"), F.lit(0.0)).alias("ore_tons"),
        F.coalesce(F.sum("waste"), F.lit(0.0)).alias("waste_tons"))
    group = by_site.groupBy(F.lit("ALL").alias("site"), "month").agg(
        *(F.sum(c).alias(c) for c in ("loads", "ore_tons", "waste_tons")))
    return by_site.unionByName(group).withColumn(
        "strip_ratio", F.when(F.col("ore_tons") != 0, F.col("waste_tons") / F.col("ore_tons")))


HOUR = 3_600_000_000  # microseconds


def shovel_queue_peaks(loads: DataFrame) -> DataFrame:
    """Most trucks waiting at each shovel at the same moment of each UTC day, and the seconds with two or more.

    A sweep over arrivals (+1) and starts of loading (-1). Waits are cut at full hours first, so that each hour
    of a shovel is swept by itself and no shovel's history gathers in one task."""
    at = lambda name: F.unix_micros(text_to_timestamp(name))
    waits = unique_events(loads).select("site", F.col("Excav").alias("excavator"), at("ArriveTimestamp").alias("a"), at("LoadingTimestamp").alias("b"))
    hours = F.sequence(F.floor(F.col("a") / HOUR), F.floor((F.col("b") - 1) / HOUR))
    cut = waits.filter("excavator is not null and b > a").withColumn("hour", F.explode(hours))
    starts, ends = F.greatest("a", F.col("hour") * HOUR), F.least("b", (F.col("hour") + 1) * HOUR)
    key = ["site", "excavator", "hour"]
    moves = (cut.select(*key, F.explode(F.array(F.struct(starts.alias("t"), F.lit(1).alias("n")), F.struct(ends.alias("t"), F.lit(-1).alias("n")))).alias("m"))
             .groupBy(*key, "m.t").agg(F.sum("m.n").alias("n")))
    sweep = Window.partitionBy(*key).orderBy("t")
    levels = moves.select(*key, F.sum("n").over(sweep).alias("waiting"), (F.lead("t").over(sweep) - F.col("t")).alias("length"))
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    return levels.groupBy("site", "excavator", day.alias("day")).agg(
        F.max("waiting").alias("most_waiting"),
        (F.sum(F.when(F.col("waiting") >= 2, F.col("length")).otherwise(0)) / 1e6).alias("crowded_seconds"))


def model_benchmark(loads: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Tonnes per truck and working day of each truck model, over the sites' trucks that the catalogue marks for the global benchmark."""
    days = (unique_events(loads).withColumn("day", F.to_date(parse_time_text("FullTimestamp"))).filter("day is not null")
            .groupBy("site", "Truck", "day").agg(F.count("*").alias("loads"), F.sum("Tons").alias("tons")))
    marked = catalogue.filter(F.upper(F.trim("Global_Benchmark_Report")) == "Y").select(
        F.upper("SRC_System").alias("_site"), F.trim("Plant_No").alias("_truck"), F.col("Equipment_Model_Name").alias("model")).distinct()
    own = days.join(marked, (site_label("site") == F.col("_site")) & (F.col("Truck") == F.col("_truck")))
    return own.groupBy("model").agg(
        F.count_distinct("site").alias("sites"), F.count_distinct("site", "Truck").alias("trucks"), F.count("*").alias("truck_days"),
        F.sum("loads").alias("loads"), F.coalesce(F.sum("tons"), F.lit(0.0)).alias("tons")).withColumn(
        "tons_per_truck_day", F.col("tons") / F.col("truck_days"))


def ore_grade_by_destination(dumps: DataFrame, buckets: DataFrame) -> DataFrame:
    """Ore tonnes and their weighted grade per dump location and day. Grades come from the shovel's record of the load; texts
    that aren't plain numbers count as no grade."""
    ore = unique_events(dumps.filter("IsOre = 1")).select("site", F.col("LoadId").alias("_load"), F.col("DumpLocation").alias("dump_location"),
                                                          F.to_date(parse_time_text("DumpingTimestamp")).alias("day"), "Tons").filter("day is not null")
    number = F.when(F.col("Grade").rlike(r"^ *[0-9]+([.][0-9]+)? *\z"), F.trim("Grade").try_cast("double"))
    grades = unique_events(buckets).select("site", F.col("Id").alias("_load"), number.alias("_grade"))
    graded = F.when(F.col("_grade").isNotNull(), F.col("Tons"))
    sums = ore.join(grades, ["site", "_load"], "left").groupBy("site", "dump_location", "day").agg(
        F.coalesce(F.sum("Tons"), F.lit(0.0)).alias("tons"), F.coalesce(F.sum(graded), F.lit(0.0)).alias("graded_tons"),
        F.sum(F.col("Tons") * F.col("_grade")).alias("_metal"))
    return sums.withColumn("grade", F.when(F.col("graded_tons") != 0, F.col("_metal") / F.col("graded_tons"))).drop("_metal")
