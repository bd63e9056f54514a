"""Equipment status analytics: time model, continuity checks, downtime
episodes, delay Pareto and the as-of status of a shovel at loading time.

Ordered per-unit work (successors, running maxima, as-of lookups) never
puts a whole unit into one task: one unit can hold a large share of all
status rows. Rows are windowed per unit *and time bucket* (an hour by
default), and what crosses a bucket boundary (the next bucket's first row,
the running maximum or the latest status so far) is carried in from a small
per-unit-bucket summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulkit.functions import epoch_to_date, parse_time_text, site_label, unit_of
from haulkit.operators.feeds import time_bucket, unique_events, with_unit
from haulkit.settings import checkpoint_root

_UNIT = ["site", "equipment"]


def _with_day_summary(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Joins per-unit-day summary columns onto rows (NULL units match NULL).
    The summary's key columns are renamed first, since it is usually derived
    from ``rows`` itself."""
    renamed = summary.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)],
                             *[c for c in summary.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        e = rows[k].eqNullSafe(renamed[f"_r{i}"])
        cond = e if cond is None else cond & e
    return rows.join(renamed, cond, "left").drop(*[f"_r{i}" for i in range(len(keys))])


def unit_time_model(status: DataFrame) -> DataFrame:
    """Seconds and events per unit, UTC day of the interval start and status
    type. Intervals are charged to their start day."""
    s = status.filter(F.col("Timestamp").isNotNull() & F.col("Duration").isNotNull()
                      & (F.col("Duration") >= 0))
    s = with_unit(unique_events(s)).withColumn("day", epoch_to_date("Timestamp"))
    return (s.groupBy("site", "equipment", "day", F.col("Status").alias("status"))
            .agg(F.sum("Duration").alias("seconds"), F.count(F.lit(1)).alias("events")))


BUCKET_SECONDS = 3600


def status_interval_gaps(status: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Gaps (positive) and overlaps (negative) between each status interval
    and the next one of the same unit, ordered by start then id."""
    checkpoint_root(status.sparkSession)
    s = with_unit(unique_events(status.filter(F.col("Timestamp").isNotNull())))
    # The narrow projection is checkpointed: the rows and their per-bucket
    # summary both read it, and the wide dedupe is not run twice.
    s = s.select(*_UNIT, "Id", "Timestamp", "Duration",
                 time_bucket(F.col("Timestamp"), bucket_seconds).alias("_b")).checkpoint()
    # Rows of one start and id (repeated keys) are ordered by duration, so
    # the order, and with it every gap, is the same on every run.
    in_day = Window.partitionBy(*_UNIT, "_b").orderBy("Timestamp", "Id", "Duration")
    s = s.withColumn("_next", F.lead(F.struct("Timestamp", "Id")).over(in_day))
    # First row of every unit-bucket, and the first row of the unit's next bucket.
    firsts = s.groupBy(*_UNIT, "_b").agg(
        F.min(F.struct("Timestamp", "Id", "Duration")).alias("_first"))
    by_day = Window.partitionBy(*_UNIT).orderBy("_b")
    carry = firsts.select(*_UNIT, "_b", F.lead(F.struct(F.col("_first.Timestamp").alias("Timestamp"),
                                                         F.col("_first.Id").alias("Id")))
                          .over(by_day).alias("_carry"))
    j = _with_day_summary(s, carry, [*_UNIT, "_b"]).select(
        *_UNIT, "Id", "Timestamp", "Duration", F.coalesce("_next", "_carry").alias("_succ"))
    gap = F.col("_succ.Timestamp") - (F.col("Timestamp") + F.col("Duration"))
    return (j.filter(F.col("_succ").isNotNull() & F.col("Duration").isNotNull())
            .select(*_UNIT, F.col("Id").alias("event_id"), F.col("_succ.Id").alias("next_event_id"),
                    gap.cast("long").alias("gap_seconds"))
            .filter(F.col("gap_seconds") != 0))


def downtime_episodes(status: DataFrame, status_value: str = "Down",
                      bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Overlapping or touching breakdown intervals of a unit merged into
    episodes: a new episode starts when an interval starts after the latest
    end of all earlier intervals of the unit."""
    s = status.filter((F.col("Status") == F.lit(status_value)) & F.col("Timestamp").isNotNull()
                      & F.col("Duration").isNotNull() & (F.col("Duration") >= 0))
    checkpoint_root(status.sparkSession)
    s = with_unit(unique_events(s)).select(
        *_UNIT, F.col("Timestamp").alias("start"),
        (F.col("Timestamp") + F.col("Duration")).alias("end"),
        time_bucket(F.col("Timestamp"), bucket_seconds).alias("_b")).checkpoint()
    order = ["start", "end"]
    in_day = Window.partitionBy(*_UNIT, "_b").orderBy(*order)
    s = s.withColumn("_prev_max", F.max("end").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    # Latest end over all earlier buckets of the unit.
    days = s.groupBy(*_UNIT, "_b").agg(F.max("end").alias("_day_max"))
    by_day = Window.partitionBy(*_UNIT).orderBy("_b")
    days = days.withColumn(
        "_carry_max", F.max("_day_max").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    s = _with_day_summary(s, days.drop("_day_max"), [*_UNIT, "_b"]).select(
        *_UNIT, "start", "end", "_b", F.greatest("_prev_max", "_carry_max").alias("_latest"))
    s = s.withColumn("_new", F.when(F.col("_latest").isNull() | (F.col("start") > F.col("_latest")),
                                    F.lit(1)).otherwise(F.lit(0)))
    # Episode number = running count of episode starts, again per bucket plus carry-in.
    s = s.withColumn("_n_in_day", F.sum("_new").over(
        in_day.rowsBetween(Window.unboundedPreceding, 0))).checkpoint()
    starts = s.groupBy(*_UNIT, "_b").agg(F.sum("_new").alias("_day_new"))
    starts = starts.withColumn(
        "_before", F.coalesce(F.sum("_day_new").over(
            by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    s = _with_day_summary(s, starts.drop("_day_new"), [*_UNIT, "_b"]).select(
        *_UNIT, "start", "end", (F.col("_n_in_day") + F.col("_before")).alias("_episode"))
    return (s.groupBy(*_UNIT, "_episode")
            .agg(F.min("start").alias("episode_start"), F.max("end").alias("episode_end"),
                 F.count(F.lit(1)).alias("events"))
            .drop("_episode"))


def delay_pareto(status: DataFrame, reasons: DataFrame, top: int = 10,
                 exclude_status: str = "Ready") -> DataFrame:
    """The delay reasons that cost each site the most hours, top ``top``."""
    s = status.filter((F.col("Status").isNull() | (F.col("Status") != F.lit(exclude_status)))
                      & F.col("Duration").isNotNull() & (F.col("Duration") >= 0))
    per_reason = (unique_events(s)
                  .groupBy("site", F.col("FieldReason").alias("reason_code"))
                  .agg((F.sum("Duration") / F.lit(3600.0)).alias("hours"),
                       F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("site").orderBy(F.col("hours").desc(),
                                           F.col("reason_code").asc_nulls_last())
    ranked = (per_reason.withColumn("rank", F.row_number().over(w).cast("int"))
              .filter(F.col("rank") <= top))
    names = (reasons.groupBy(F.col("site").alias("_rsite"), F.col("FieldId").alias("_code"))
             .agg(F.min("FieldName").alias("reason_name")))
    j = ranked.join(names, (ranked["site"] == names["_rsite"])
                    & (ranked["reason_code"].cast("string") == names["_code"]), "left")
    return j.select("site", "rank", "reason_code", "reason_name", "hours", "events")


def status_with_reason_names(status: DataFrame, reasons: DataFrame, enum: DataFrame,
                             status_types: int = 19) -> DataFrame:
    """Status events with reason name and category and the status-type code."""
    s = with_unit(unique_events(status))
    r = reasons.select(F.col("site").alias("_rsite"), F.col("FieldId").alias("_code"),
                       F.col("FieldName").alias("reason_name"), F.col("Category").alias("category"))
    e = enum.filter(F.col("EnumTypeId") == status_types).select(
        F.col("site").alias("_esite"), F.col("Description").alias("_desc"),
        F.col("Id").alias("status_code"))
    j = s.join(r, (s["site"] == r["_rsite"]) & (s["FieldReason"].cast("string") == r["_code"]), "left")
    j = j.join(e, (j["site"] == e["_esite"]) & (j["Status"] == e["_desc"]), "left")
    return j.select("site", F.col("Id").alias("event_id"), "equipment",
                    F.timestamp_seconds("Timestamp").alias("start_time"),
                    F.col("Duration").alias("duration"), F.col("Status").alias("status"),
                    F.col("FieldReason").alias("reason_code"), "reason_name", "category",
                    "status_code")


def load_status_asof(loads: DataFrame, status: DataFrame,
                     bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each load with the shovel's status in force when loading began: the
    latest status row of the same site and unit starting at or before the
    loading time (latest start, then highest id).

    Loads and status rows are merged into one time-ordered stream per unit
    and time bucket; the latest status of earlier buckets is carried in from
    a per-unit-bucket summary, so no unit is ever processed in a single task.
    """
    checkpoint_root(loads.sparkSession)
    l = unique_events(loads)
    t = parse_time_text("LoadingTimestamp")
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), t)
    l = l.select("site", F.col("Id").alias("load_id"), F.col("Excav").alias("excavator"),
                 micros.alias("_t"))
    # Only the status history of units that load trucks matters; the list of
    # loading units is tiny, so this semi-join is broadcast and drops the
    # trucks' and ancillary units' rows before the dedupe shuffle.
    loaders = loads.select(F.col("site").alias("_ls"), F.col("Excav").alias("_lu")).distinct()
    status = status.join(loaders, (status["site"] == loaders["_ls"])
                         & (unit_of("Eqmt", "AuxEqmt") == loaders["_lu"]), "left_semi")
    s = with_unit(unique_events(status)).filter(
        F.col("Timestamp").isNotNull() & F.col("equipment").isNotNull())
    status_rows = s.select(
        "site", F.col("equipment").alias("excavator"), F.lit(None).cast("long").alias("load_id"),
        (F.col("Timestamp") * F.lit(1_000_000)).alias("_t"), F.lit(0).alias("_kind"),
        F.struct(F.col("Timestamp").alias("ts"), F.col("Id").alias("id"),
                 F.col("Status").alias("status")).alias("_st"))
    load_rows = l.filter(F.col("_t").isNotNull() & F.col("excavator").isNotNull()).select(
        "site", "excavator", "load_id", "_t", F.lit(1).alias("_kind"),
        F.lit(None).cast(status_rows.schema["_st"].dataType).alias("_st"))
    u = status_rows.unionByName(load_rows).withColumn(
        "_b", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000)).cast("long"))
    key = ["site", "excavator"]
    in_day = (Window.partitionBy(*key, "_b").orderBy("_t", "_kind")
              .rowsBetween(Window.unboundedPreceding, 0))
    u = u.withColumn("_so_far", F.max("_st").over(in_day)).checkpoint()
    days = u.groupBy(*key, "_b").agg(F.max("_st").alias("_day_last"))
    by_day = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_carry", F.max("_day_last").over(by_day))
    hits = _with_day_summary(u.filter(F.col("_kind") == 1), days.drop("_day_last"),
                             [*key, "_b"]).select(
        "site", "load_id", "excavator", F.greatest("_so_far", "_carry").alias("_st"))
    # Loads with no readable time or no unit get NULL status columns.
    misses = l.filter(F.col("_t").isNull() | F.col("excavator").isNull()).select(
        "site", "load_id", "excavator", F.lit(None).cast(hits.schema["_st"].dataType).alias("_st"))
    j = hits.unionByName(misses)
    return j.select("site", "load_id", "excavator",
                    F.col("_st.id").alias("status_event_id"), F.col("_st.status").alias("status"),
                    F.timestamp_seconds(F.col("_st.ts")).alias("status_since"))


def inactive_units_reporting(catalogue: DataFrame, status: DataFrame) -> DataFrame:
    """Catalogued units marked inactive that still report status events.

    Status rows are first reduced to one row per site and unit (events and
    latest report), so only that summary meets the catalogue.
    """
    s = with_unit(unique_events(status))
    per_unit = s.groupBy("site", "equipment").agg(
        F.count(F.lit(1)).alias("events"), F.max("Timestamp").alias("_last"))
    sites = per_unit.select("site").distinct().withColumn("_label", site_label("site"))
    active = F.coalesce(F.upper(F.trim(F.col("Equipment_Is_Active"))), F.lit("")) == F.lit("Y")
    cat = catalogue.filter(F.col("Plant_No").isNotNull() & ~active)
    cat = cat.join(sites, F.upper(cat["SRC_System"]) == sites["_label"], "inner").select(
        F.col("site").alias("_csite"), "Equipment_ID", F.trim("Plant_No").alias("plant_no"))
    j = per_unit.join(cat, (per_unit["site"] == cat["_csite"])
                      & (per_unit["equipment"] == cat["plant_no"]), "inner")
    return (j.groupBy("site", F.col("Equipment_ID").alias("equipment_id"), "plant_no")
            .agg(F.sum("events").alias("events"), F.max("_last").alias("_last"))
            .select("site", "equipment_id", "plant_no", "events",
                    F.timestamp_seconds("_last").alias("last_report")))


def unit_reliability(status: DataFrame) -> DataFrame:
    """Mean time between failures and to repair per unit with a failure, from its
    merged downtime episodes and the time between its first and last status."""
    seen = with_unit(status.filter("Timestamp IS NOT NULL AND Duration >= 0")).groupBy(*_UNIT).agg(
        ((F.max(F.col("Timestamp") + F.col("Duration")) - F.min("Timestamp")) / 3600).alias("observed"))
    hours = (F.col("episode_end") - F.col("episode_start")) / 3600
    down = downtime_episodes(status).groupBy(*_UNIT).agg(
        F.count(F.lit(1)).alias("failures"), (F.sum(F.col("episode_end") - F.col("episode_start")) / 3600).alias("down_hours"),
        F.max(hours).alias("longest_hours"))
    joined = down.join(seen, (down["site"].eqNullSafe(seen["site"])) & (down["equipment"].eqNullSafe(seen["equipment"])))
    return joined.select(
        down["site"], down["equipment"], "failures", "down_hours", (F.col("down_hours") / F.col("failures")).alias("mttr_hours"),
        ((F.col("observed") - F.col("down_hours")) / F.col("failures")).alias("mtbf_hours"), "longest_hours")
