"""Data-quality checks over the feeds: completeness between loads and dumps,
repeated deliveries, late rows, catalogue coverage, the shift calendar,
crew rosters and reason-code formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulkit.functions import epoch_to_date, is_numeric, parse_time_text, text_to_timestamp
from haulkit.operators.cleaning import catalogue_for_sites
from haulkit.operators.feeds import unique_events


def orphan_loads_dumps(loads: DataFrame, dumps: DataFrame) -> DataFrame:
    """Loads with no dump of that load, and dumps whose load is missing."""
    l = loads.select("site", "Id").distinct()
    d = dumps.select("site", "Id", "LoadId")
    dl = d.select(F.col("site").alias("_s"), F.col("LoadId").alias("_l")).distinct()
    no_dump = (l.join(dl, (l["site"] == dl["_s"]) & (l["Id"] == dl["_l"]), "left_anti")
               .select("site", F.lit("load_without_dump").alias("kind"), F.col("Id").alias("id")))
    lk = l.select(F.col("site").alias("_s"), F.col("Id").alias("_l"))
    # Dumps without a load id are orphans outright; keeping them out of the
    # join also keeps them from all hashing to one shuffle partition.
    unlinked = d.filter(F.col("LoadId").isNull())
    linked = d.filter(F.col("LoadId").isNotNull())
    missing = linked.join(lk, (linked["site"] == lk["_s"]) & (linked["LoadId"] == lk["_l"]),
                          "left_anti")
    no_load = (unlinked.unionByName(missing)
               .select("site", F.lit("dump_without_load").alias("kind"), F.col("Id").alias("id"))
               .distinct())
    return no_dump.unionByName(no_load)


def duplicate_rows_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and delivering file: rows, distinct rows and repeats, for
    files that repeat at least one row. Copies collapse in the map-side
    partial aggregate, so repeats never travel through the shuffle."""
    out = None
    for name, df in sorted(feeds.items()):
        per_row = df.groupBy(*df.columns).count()
        per_file = (per_row.groupBy("source_file")
                    .agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                    .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
                    .filter(F.col("repeated") > 0)
                    .select(F.lit(name).alias("feed"), "source_file", "rows", "distinct_rows",
                            "repeated"))
        out = per_file if out is None else out.unionByName(per_file)
    return out


# Column holding each feed's event time, and whether it is epoch seconds.
EVENT_TIMES = {
    "status_events": ("Timestamp", True),
    "truck_loads": ("FullTimestamp", False),
    "bucket_loads": ("FullTimestamp", False),
    "truck_dumps": ("DumpingTimestamp", False),
}


def late_rows_report(feeds: dict[str, DataFrame], landing: DataFrame) -> DataFrame:
    """Rows delivered in a file of a later day than the event they record.

    Rows are first counted per site, file and event day, so only that small
    summary is joined to the landing listing.
    """
    files = landing.select(F.col("file_path"), F.col("slice").alias("slice"),
                           F.try_to_date(F.substring("slice", 1, 10), "yyyy/MM/dd").alias("_fday"))
    per_day = None
    for name, df in sorted(feeds.items()):
        col, epoch = EVENT_TIMES[name]
        day = epoch_to_date(col) if epoch else F.to_date(parse_time_text(col))
        counts = (df.select("site", "source_file", day.alias("_eday"))
                  .filter(F.col("_eday").isNotNull())
                  .groupBy("site", "source_file", "_eday").count()
                  .withColumn("feed", F.lit(name)))
        per_day = counts if per_day is None else per_day.unionByName(counts)
    # One join of the small per-file summary of all feeds with the listing.
    j = per_day.join(files, per_day["source_file"] == files["file_path"], "inner")
    return (j.filter(F.col("_fday") > F.col("_eday"))
            .groupBy("feed", "site", "slice")
            .agg(F.sum("count").alias("late_rows"),
                 F.max(F.datediff("_fday", "_eday")).cast("int").alias("max_days_late")))


def catalogue_match_summary(units: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per site, units matching the catalogue, units only in the feed and
    catalogue rows only in the catalogue (zero counts included)."""
    observed = units.select("site", "FieldId").distinct()
    cat = catalogue_for_sites(catalogue, observed).select(
        F.col("site").alias("_msite"), "Equipment_ID", "Plant_No")
    j = observed.join(cat, (observed["site"] == cat["_msite"])
                      & (observed["FieldId"] == F.trim(cat["Plant_No"])), "full")
    j = j.select(F.coalesce(observed["site"], cat["_msite"]).alias("site"),
                 observed["FieldId"].isNotNull().alias("_o"), cat["Equipment_ID"].isNotNull().alias("_c"))
    counts = j.groupBy("site").agg(
        F.count_if(F.col("_o") & F.col("_c")).alias("matched"),
        F.count_if(F.col("_o") & ~F.col("_c")).alias("observed_only"),
        F.count_if(~F.col("_o") & F.col("_c")).alias("catalogue_only"))
    return counts.select("site", F.expr(
        "stack(3, 'matched', matched, 'observed_only', observed_only, "
        "'catalogue_only', catalogue_only) AS (outcome, units)"))


def shift_calendar_coverage(shifts: DataFrame, feeds: list[DataFrame]) -> DataFrame:
    """Shifts referenced by the feeds but missing from the calendar, and
    calendar shifts listed more than once with different values."""
    refs = None
    for df in feeds:
        r = df.select("site", "ShiftId").filter(F.col("ShiftId").isNotNull())
        refs = r if refs is None else refs.unionByName(r)
    refs = refs.distinct()
    cal = shifts.filter(F.col("ShiftId").isNotNull())
    keys = cal.select(F.col("site").alias("_s"), F.col("ShiftId").alias("_id")).distinct()
    missing = (refs.join(keys, (refs["site"] == keys["_s"]) & (refs["ShiftId"] == keys["_id"]),
                         "left_anti")
               .select("site", F.col("ShiftId").alias("shift_id"), F.lit("missing").alias("issue"),
                       F.lit(0).cast("long").alias("entries")))
    conflicting = (cal.distinct().groupBy("site", F.col("ShiftId").alias("shift_id"))
                   .agg(F.count(F.lit(1)).alias("entries"))
                   .filter(F.col("entries") >= 2)
                   .select("site", "shift_id", F.lit("conflicting").alias("issue"), "entries"))
    return missing.unionByName(conflicting)


def crew_attribution_check(loads: DataFrame, shifts: DataFrame,
                           prefix: str = "Crew ") -> DataFrame:
    """Loads whose crew is not the crew the calendar gives their shift. The
    calendar is first reduced to one row per shift (its crews as a set)."""
    per_shift = (shifts.groupBy(F.col("site").alias("_s"), F.col("ShiftId").alias("_id"))
                 .agg(F.collect_set(F.concat(F.lit(prefix), F.col("Crew"))).alias("_crews"),
                      F.min("Crew").alias("calendar_crew")))
    l = unique_events(loads).select("site", "Id", "ShiftId", "Crew")
    j = l.join(per_shift, (l["site"] == per_shift["_s"]) & (l["ShiftId"] == per_shift["_id"]),
               "inner")
    matches = F.coalesce(F.array_contains("_crews", F.col("Crew")), F.lit(False))
    return j.filter(~matches).select(
        "site", F.col("Id").alias("load_id"), F.col("ShiftId").alias("shift_id"),
        F.col("Crew").alias("load_crew"), "calendar_crew")


def numeric_code_check(reasons: DataFrame) -> DataFrame:
    """Flags reason codes that are plain digit strings."""
    return reasons.select("site", F.col("FieldId").alias("code"),
                          is_numeric("FieldId").alias("is_numeric"))


def shift_handover_gaps(log: DataFrame, loads: DataFrame, status: DataFrame) -> DataFrame:
    """Loads and status events that fall between one crew's sign-off and the
    next crew's sign-on. Gaps are cut into hours, so events meet them by an
    equality join instead of a comparison with every gap of the site."""
    ids = log.select("site", "ShiftId").distinct().withColumn(
        "shift_after", F.lead("ShiftId").over(Window.partitionBy("site").orderBy("ShiftId")))
    off = log.select("site", "ShiftId", F.col("SignOffTimestamp").alias("off"))
    on = log.select("site", F.col("ShiftId").alias("shift_after"), F.col("SignOnTimestamp").alias("on"))
    gaps = (off.join(ids, ["site", "ShiftId"]).join(on, ["site", "shift_after"]).filter("off < on").distinct()
            .withColumnRenamed("ShiftId", "shift_before")
            .withColumn("hour", F.explode(F.expr("sequence(floor(off / 3600), floor(on / 3600))"))))
    events = unique_events(loads).select(
        "site", F.lit("load").alias("kind"), F.col("Id").alias("id"), text_to_timestamp("FullTimestamp").alias("event_time")).unionByName(
        unique_events(status).select("site", F.lit("status"), F.col("Id"), F.timestamp_seconds("Timestamp")).toDF("site", "kind", "id", "event_time"))
    events = events.filter("event_time IS NOT NULL").withColumn("hour", F.floor(F.unix_micros("event_time") / 3_600_000_000))
    return events.join(gaps, ["site", "hour"]).filter(
        (F.col("event_time") >= F.timestamp_seconds("off")) & (F.col("event_time") < F.timestamp_seconds("on"))).select(
        "site", "kind", "id", "event_time", "shift_before", "shift_after")
