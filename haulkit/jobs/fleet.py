"""Fleet analytics and data-quality jobs over a folder of curated feeds.

SQL constants state the same results in plain SQL (DuckDB dialect) over
the feed tables, for cross-checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulkit.operators import checks, cycle, production, status, utilisation
from haulkit.sources.tables import Tables


def haul_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return production.haul_cycles(t.truck_loads, t.truck_dumps)


def shift_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.shift_production(Tables(spark, tables_dir).truck_loads)


def shovel_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.shovel_productivity(Tables(spark, tables_dir).truck_loads)


def operator_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.operator_ranking(Tables(spark, tables_dir).truck_loads)


def crew_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.crew_comparison(Tables(spark, tables_dir).truck_loads)


def truck_haul_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.truck_haul_distance(Tables(spark, tables_dir).truck_loads)


def daily_material_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.daily_material_movement(Tables(spark, tables_dir).truck_loads)


def queue_by_shovel_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.queue_by_shovel_hour(Tables(spark, tables_dir).truck_loads)


def overloaded_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.overloaded_loads(Tables(spark, tables_dir).truck_loads)


def bucket_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.bucket_passes(Tables(spark, tables_dir).bucket_loads)


def payload_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.payload_compliance(Tables(spark, tables_dir).truck_loads)


def material_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return production.material_reconciliation(t.truck_loads, t.truck_dumps)


def unit_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.unit_time_model(Tables(spark, tables_dir).status_events)


def status_interval_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.status_interval_gaps(Tables(spark, tables_dir).status_events)


def downtime_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.downtime_episodes(Tables(spark, tables_dir).status_events)


def delay_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return status.delay_pareto(t.status_events, t.delay_codes)


def status_with_reason_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return status.status_with_reason_names(t.status_events, t.delay_codes, t.code_lists)


def load_status_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return status.load_status_asof(t.truck_loads, t.status_events)


def inactive_units_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return status.inactive_units_reporting(t.equipment_catalogue, t.status_events)


def orphan_loads_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return checks.orphan_loads_dumps(t.truck_loads, t.truck_dumps)


def _feeds(t: Tables) -> dict[str, DataFrame]:
    return {n: t.get(n) for n in ("status_events", "truck_loads", "truck_dumps", "bucket_loads")}


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_rows_report(_feeds(Tables(spark, tables_dir)))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return checks.late_rows_report(_feeds(t), t.landing_files)


def catalogue_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return checks.catalogue_match_summary(t.fleet_units, t.equipment_catalogue)


def shift_calendar_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return checks.shift_calendar_coverage(t.shift_calendar, list(_feeds(t).values()))


def crew_attribution_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return checks.crew_attribution_check(t.truck_loads, t.shift_calendar)


def numeric_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.numeric_code_check(Tables(spark, tables_dir).delay_codes)


def unit_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.unit_reliability(Tables(spark, tables_dir).status_events)


def group_monthly_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return production.group_monthly_production(t.truck_loads, t.cycle_hauls, t.site_lists)


def shift_handover_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return checks.shift_handover_gaps(t.shift_log, t.truck_loads, t.status_events)


def shovel_queue_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.shovel_queue_peaks(Tables(spark, tables_dir).truck_loads)


def cycle_downtime_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cycle.cycle_downtime_hours(t.cycle_status, t.site_lists)


def site_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return utilisation.site_availability(t.status_events, t.site_lists)


def truck_day_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return utilisation.truck_day_activities(t.truck_loads, t.truck_dumps, t.status_events)


def model_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return production.model_benchmark(t.truck_loads, t.equipment_catalogue)


def ore_grade_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return production.ore_grade_by_destination(t.truck_dumps, t.bucket_loads)


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect).

_LOADS = "(SELECT DISTINCT * EXCLUDE (source_file) FROM truck_loads)"
_DUMPS = "(SELECT DISTINCT * EXCLUDE (source_file) FROM truck_dumps)"
_STATUS = "(SELECT DISTINCT * EXCLUDE (source_file) FROM status_events)"
_BUCKETS = "(SELECT DISTINCT * EXCLUDE (source_file) FROM bucket_loads)"
_UNIT = "CASE WHEN Eqmt IS NULL OR Eqmt IN ('', 'null') THEN AuxEqmt ELSE Eqmt END"


def _secs(text: str) -> str:
    return f"CAST(floor(epoch_us(TRY_CAST({text} AS TIMESTAMP)) / 1000000) AS BIGINT)"


def _ts(text: str) -> str:
    return f"TRY_CAST({text} AS TIMESTAMP)"


HAUL_CYCLES_SQL = f"""
SELECT l.site, l.Id AS load_id, d.Id AS dump_id, l.Truck AS truck, l.Excav AS excavator,
  l.Tons AS tons, {_ts("l.FullTimestamp")} AS full_time, {_ts("d.DumpingTimestamp")} AS dump_time,
  {_secs("d.DumpingTimestamp")} - {_secs("l.FullTimestamp")} AS full_haul_seconds,
  {_secs("d.EmptyTimestamp")} - {_secs("l.AssignTimestamp")} AS cycle_seconds
FROM {_LOADS} l LEFT JOIN {_DUMPS} d ON l.site = d.site AND d.LoadId = l.Id
"""

SHIFT_PRODUCTION_SQL = f"""
SELECT site, ShiftId AS shift_id, IsOre AS is_ore, count(*) AS loads, sum(Tons) AS tons,
  sum(Tonnage) AS tonnage
FROM {_LOADS} GROUP BY ALL
"""

SHOVEL_PRODUCTIVITY_SQL = f"""
SELECT *, CASE WHEN loading_seconds <> 0 THEN tons / (loading_seconds / 3600.0) END
  AS tons_per_loading_hour
FROM (SELECT site, Excav AS excavator, CAST({_ts("FullTimestamp")} AS DATE) AS day,
        count(*) AS loads, sum(Tons) AS tons, sum(LoadingTime) AS loading_seconds
      FROM {_LOADS} WHERE {_ts("FullTimestamp")} IS NOT NULL GROUP BY ALL)
"""

OPERATOR_RANKING_SQL = f"""
SELECT site, month, operator_id, CAST(tons AS DOUBLE) AS tons, loads,
  CAST(rank() OVER (PARTITION BY site, month ORDER BY tons DESC) AS INT) AS rank
FROM (SELECT site, strftime({_ts("FullTimestamp")}, '%Y-%m') AS month, TruckOperId AS operator_id,
        coalesce(sum(CAST(Tons AS DECIMAL(38,9))), 0) AS tons, count(*) AS loads
      FROM {_LOADS}
      WHERE {_ts("FullTimestamp")} IS NOT NULL AND TruckOperId IS NOT NULL GROUP BY ALL)
"""

CREW_COMPARISON_SQL = f"""
SELECT site, Crew AS crew, count(*) AS loads, avg(QueueTime) AS avg_queue_seconds,
  avg(Tons) AS avg_tons
FROM {_LOADS} GROUP BY ALL
"""

TRUCK_HAUL_DISTANCE_SQL = f"""
SELECT site, Truck AS truck, ShiftId AS shift_id, count(*) AS loads,
  sum(TotalDistance) / 1000.0 AS km, coalesce(sum(Tons * TotalDistance) / 1000.0, 0) AS tonne_km
FROM {_LOADS} GROUP BY ALL
"""

DAILY_MATERIAL_MOVEMENT_SQL = f"""
WITH daily AS (
  SELECT site, CAST({_ts("FullTimestamp")} AS DATE) AS day, IsOre AS is_ore,
    coalesce(sum(Tons), 0) AS tons
  FROM {_LOADS} WHERE {_ts("FullTimestamp")} IS NOT NULL AND IsOre IS NOT NULL GROUP BY ALL)
SELECT a.site, a.day, a.is_ore, a.tons, sum(b.tons) AS tons_7d
FROM daily a JOIN daily b ON a.site = b.site AND a.is_ore = b.is_ore
  AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.site, a.day, a.is_ore, a.tons
"""

QUEUE_BY_SHOVEL_HOUR_SQL = f"""
SELECT site, Excav AS excavator, CAST(hour({_ts("ArriveTimestamp")}) AS INT) AS hour,
  count(*) AS loads, avg(QueueTime) AS avg_queue_seconds, max(QueueTime) AS max_queue_seconds
FROM {_LOADS} WHERE {_ts("ArriveTimestamp")} IS NOT NULL AND QueueTime IS NOT NULL GROUP BY ALL
"""

OVERLOADED_LOADS_SQL = f"""
SELECT site, Id AS load_id, Truck AS truck, Tons AS tons, TruckSize AS truck_size,
  Tons / TruckSize AS load_ratio
FROM {_LOADS}
WHERE Tons IS NOT NULL AND TruckSize IS NOT NULL AND TruckSize > 0 AND Tons > 1.10 * TruckSize
"""

BUCKET_PASSES_SQL = "\nUNION ALL\n".join(
    f"SELECT site, Id AS load_id, Excav AS excavator, {k} AS pass, Buckettons{k} AS tons, "
    f"Buckettime{k} AS pass_time FROM {_BUCKETS} "
    f"WHERE Buckettons{k} IS NOT NULL OR Buckettime{k} IS NOT NULL"
    for k in range(1, 13))

UNIT_TIME_MODEL_SQL = f"""
SELECT site, {_UNIT} AS equipment, CAST(make_timestamp("Timestamp" * 1000000) AS DATE) AS day,
  Status AS status, sum(Duration) AS seconds, count(*) AS events
FROM {_STATUS}
WHERE "Timestamp" IS NOT NULL AND Duration IS NOT NULL AND Duration >= 0
GROUP BY ALL
"""

STATUS_INTERVAL_GAPS_SQL = f"""
SELECT site, equipment, Id AS event_id, next_id AS next_event_id,
  next_ts - ("Timestamp" + Duration) AS gap_seconds
FROM (SELECT site, {_UNIT} AS equipment, Id, "Timestamp", Duration,
        lead("Timestamp") OVER w AS next_ts, lead(Id) OVER w AS next_id
      FROM {_STATUS} WHERE "Timestamp" IS NOT NULL
      WINDOW w AS (PARTITION BY site, {_UNIT} ORDER BY "Timestamp", Id, Duration NULLS FIRST))
WHERE next_id IS NOT NULL AND Duration IS NOT NULL AND next_ts - ("Timestamp" + Duration) <> 0
"""

DOWNTIME_EPISODES_SQL = f"""
WITH s AS (
  SELECT site, {_UNIT} AS equipment, "Timestamp" AS start, "Timestamp" + Duration AS "end"
  FROM {_STATUS}
  WHERE Status = 'Down' AND "Timestamp" IS NOT NULL AND Duration IS NOT NULL AND Duration >= 0),
m AS (
  SELECT *, max("end") OVER (PARTITION BY site, equipment ORDER BY start, "end"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM s),
e AS (
  SELECT *, sum(CASE WHEN latest IS NULL OR start > latest THEN 1 ELSE 0 END)
    OVER (PARTITION BY site, equipment ORDER BY start, "end"
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM m)
SELECT site, equipment, min(start) AS episode_start, max("end") AS episode_end,
  count(*) AS events
FROM e GROUP BY site, equipment, episode
"""

DELAY_PARETO_SQL = f"""
WITH r AS (
  SELECT site, FieldReason AS reason_code, sum(Duration) / 3600.0 AS hours, count(*) AS events
  FROM {_STATUS}
  WHERE (Status IS NULL OR Status <> 'Ready') AND Duration IS NOT NULL AND Duration >= 0
  GROUP BY ALL),
k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY hours DESC, reason_code ASC NULLS LAST)
    AS INT) AS rank FROM r),
n AS (SELECT site, FieldId, min(FieldName) AS reason_name FROM delay_codes GROUP BY ALL)
SELECT k.site, k.rank, k.reason_code, n.reason_name, k.hours, k.events
FROM k LEFT JOIN n ON k.site = n.site AND CAST(k.reason_code AS VARCHAR) = n.FieldId
WHERE k.rank <= 10
"""

STATUS_WITH_REASON_NAMES_SQL = f"""
SELECT s.site, s.Id AS event_id, {_UNIT} AS equipment, to_timestamp(s."Timestamp") AS start_time,
  s.Duration AS duration, s.Status AS status, s.FieldReason AS reason_code,
  r.FieldName AS reason_name, r.Category AS category, e.Id AS status_code
FROM {_STATUS} s
LEFT JOIN delay_codes r ON s.site = r.site AND CAST(s.FieldReason AS VARCHAR) = r.FieldId
LEFT JOIN (SELECT * FROM code_lists WHERE EnumTypeId = 19) e
  ON s.site = e.site AND s.Status = e.Description
"""

LOAD_STATUS_ASOF_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS rid, site, Id AS load_id, Excav AS excavator,
             epoch_us(TRY_CAST(LoadingTimestamp AS TIMESTAMP)) AS t FROM {_LOADS}),
s AS (SELECT site, {_UNIT} AS equipment, Id, "Timestamp", Status FROM {_STATUS}
      WHERE "Timestamp" IS NOT NULL),
c AS (
  SELECT l.site, l.load_id, l.excavator, l.t, s.Id, s."Timestamp", s.Status,
    row_number() OVER (PARTITION BY l.rid ORDER BY s."Timestamp" DESC, s.Id DESC,
                       s.Status DESC NULLS LAST) AS rn
  FROM l LEFT JOIN s ON l.site = s.site AND s.equipment = l.excavator
    AND s."Timestamp" * 1000000 <= l.t)
SELECT site, load_id, excavator, Id AS status_event_id, Status AS status,
  to_timestamp("Timestamp") AS status_since
FROM c WHERE rn = 1
"""

INACTIVE_UNITS_REPORTING_SQL = f"""
WITH s AS (SELECT site, {_UNIT} AS equipment, "Timestamp" FROM {_STATUS}),
c AS (SELECT DISTINCT x.site, e.Equipment_ID, trim(e.Plant_No) AS plant_no
      FROM equipment_catalogue e JOIN (SELECT DISTINCT site FROM s) x
        ON upper(e.SRC_System) = replace(upper(x.site), '_', ' ')
      WHERE e.Plant_No IS NOT NULL AND coalesce(upper(trim(e.Equipment_Is_Active)), '') <> 'Y')
SELECT c.site, c.Equipment_ID AS equipment_id, c.plant_no, count(*) AS events,
  to_timestamp(max(s."Timestamp")) AS last_report
FROM c JOIN s ON c.site = s.site AND s.equipment = c.plant_no
GROUP BY ALL
"""

ORPHAN_LOADS_DUMPS_SQL = """
SELECT DISTINCT l.site, 'load_without_dump' AS kind, l.Id AS id FROM truck_loads l
WHERE NOT EXISTS (SELECT 1 FROM truck_dumps d WHERE d.site = l.site AND d.LoadId = l.Id)
UNION ALL
SELECT DISTINCT d.site, 'dump_without_load' AS kind, d.Id AS id FROM truck_dumps d
WHERE d.LoadId IS NULL
   OR NOT EXISTS (SELECT 1 FROM truck_loads l WHERE l.site = d.site AND l.Id = d.LoadId)
"""

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed, source_file, sum(n) AS rows, count(*) AS distinct_rows, "
    f"sum(n) - count(*) AS repeated "
    f"FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY source_file "
    f"HAVING sum(n) - count(*) > 0"
    for t in ("bucket_loads", "status_events", "truck_dumps", "truck_loads"))


def _late(feed: str, day: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, f.site, lf.slice, count(*) AS late_rows, "
        f"CAST(max(strptime(substr(lf.slice, 1, 10), '%Y/%m/%d')::DATE - {day}) AS INT) "
        f"AS max_days_late "
        f"FROM {feed} f JOIN landing_files lf ON lf.file_path = f.source_file "
        f"WHERE {day} IS NOT NULL "
        f"AND strptime(substr(lf.slice, 1, 10), '%Y/%m/%d')::DATE > {day} "
        f"GROUP BY f.site, lf.slice")


LATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join([
    _late("status_events", 'CAST(make_timestamp(f."Timestamp" * 1000000) AS DATE)'),
    _late("truck_loads", "CAST(TRY_CAST(f.FullTimestamp AS TIMESTAMP) AS DATE)"),
    _late("bucket_loads", "CAST(TRY_CAST(f.FullTimestamp AS TIMESTAMP) AS DATE)"),
    _late("truck_dumps", "CAST(TRY_CAST(f.DumpingTimestamp AS TIMESTAMP) AS DATE)"),
])

CATALOGUE_MATCH_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT site, FieldId FROM fleet_units),
c AS (SELECT e.*, x.site AS msite FROM equipment_catalogue e
      JOIN (SELECT DISTINCT site FROM o) x ON upper(e.SRC_System) = replace(upper(x.site), '_', ' ')
      WHERE e.Plant_No IS NOT NULL),
j AS (SELECT coalesce(o.site, c.msite) AS site, o.FieldId IS NOT NULL AS ob,
        c.Equipment_ID IS NOT NULL AS ca
      FROM o FULL OUTER JOIN c ON o.site = c.msite AND o.FieldId = trim(c.Plant_No)),
g AS (SELECT site, count_if(ob AND ca) AS matched, count_if(ob AND NOT ca) AS observed_only,
        count_if(NOT ob AND ca) AS catalogue_only FROM j GROUP BY site)
SELECT site, 'matched' AS outcome, matched AS units FROM g
UNION ALL SELECT site, 'observed_only', observed_only FROM g
UNION ALL SELECT site, 'catalogue_only', catalogue_only FROM g
"""

SHIFT_CALENDAR_COVERAGE_SQL = """
WITH refs AS (
  SELECT site, ShiftId FROM status_events WHERE ShiftId IS NOT NULL
  UNION SELECT site, ShiftId FROM truck_loads WHERE ShiftId IS NOT NULL
  UNION SELECT site, ShiftId FROM truck_dumps WHERE ShiftId IS NOT NULL
  UNION SELECT site, ShiftId FROM bucket_loads WHERE ShiftId IS NOT NULL)
SELECT r.site, r.ShiftId AS shift_id, 'missing' AS issue, CAST(0 AS BIGINT) AS entries FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM shift_calendar c WHERE c.site = r.site AND c.ShiftId = r.ShiftId)
UNION ALL
SELECT site, ShiftId, 'conflicting', count(*) FROM (SELECT DISTINCT * FROM shift_calendar
  WHERE ShiftId IS NOT NULL) GROUP BY site, ShiftId HAVING count(*) >= 2
"""

CREW_ATTRIBUTION_CHECK_SQL = f"""
WITH c AS (SELECT site, ShiftId, list(DISTINCT 'Crew ' || Crew) FILTER (WHERE Crew IS NOT NULL)
             AS crews, min(Crew) AS calendar_crew
           FROM shift_calendar GROUP BY site, ShiftId)
SELECT l.site, l.Id AS load_id, l.ShiftId AS shift_id, l.Crew AS load_crew, c.calendar_crew
FROM {_LOADS} l JOIN c ON l.site = c.site AND l.ShiftId = c.ShiftId
WHERE NOT coalesce(list_contains(c.crews, l.Crew), false)
"""

NUMERIC_CODE_CHECK_SQL = """
SELECT site, FieldId AS code, coalesce(regexp_full_match(FieldId, '\\p{Nd}+'), false) AS is_numeric
FROM delay_codes
"""

PAYLOAD_COMPLIANCE_SQL = f"""
SELECT *, mean_ratio <= 1.0 AND share_over <= 0.10 AND share_over_limit = 0 AS compliant
FROM (SELECT site, Truck AS truck, count(*) AS loads, avg(Tons / TruckSize) AS mean_ratio,
        count_if(Tons / TruckSize > 1.10) / count(*) AS share_over,
        count_if(Tons / TruckSize > 1.20) / count(*) AS share_over_limit
      FROM {_LOADS} WHERE Tons IS NOT NULL AND TruckSize IS NOT NULL AND TruckSize > 0
      GROUP BY ALL)
"""

MATERIAL_RECONCILIATION_SQL = f"""
WITH l AS (SELECT site, CAST({_ts("FullTimestamp")} AS DATE) AS day, MaterialType AS material,
             coalesce(sum(Tons), 0) AS loaded_tons
           FROM {_LOADS} WHERE {_ts("FullTimestamp")} IS NOT NULL GROUP BY ALL),
d AS (SELECT site, CAST({_ts("DumpingTimestamp")} AS DATE) AS day, MaterialType AS material,
        coalesce(sum(Tons), 0) AS dumped_tons
      FROM {_DUMPS} WHERE {_ts("DumpingTimestamp")} IS NOT NULL GROUP BY ALL)
SELECT coalesce(l.site, d.site) AS site, coalesce(l.day, d.day) AS day,
  coalesce(l.material, d.material) AS material, coalesce(l.loaded_tons, 0) AS loaded_tons,
  coalesce(d.dumped_tons, 0) AS dumped_tons,
  coalesce(l.loaded_tons, 0) - coalesce(d.dumped_tons, 0) AS difference
FROM l FULL OUTER JOIN d ON l.site IS NOT DISTINCT FROM d.site AND l.day IS NOT DISTINCT FROM d.day
  AND l.material IS NOT DISTINCT FROM d.material
"""

UNIT_RELIABILITY_SQL = f"""
WITH seen AS (
  SELECT site, {_UNIT} AS equipment, (max("Timestamp" + Duration) - min("Timestamp")) / 3600.0 AS observed
  FROM status_events WHERE "Timestamp" IS NOT NULL AND Duration >= 0 GROUP BY ALL),
e AS ({DOWNTIME_EPISODES_SQL}),
d AS (SELECT site, equipment, count(*) AS failures, sum(episode_end - episode_start) / 3600.0 AS down_hours,
        max(episode_end - episode_start) / 3600.0 AS longest_hours FROM e GROUP BY ALL)
SELECT d.site, d.equipment, failures, down_hours, down_hours / failures AS mttr_hours,
  (observed - down_hours) / failures AS mtbf_hours, longest_hours
FROM d JOIN seen ON d.site = seen.site AND d.equipment IS NOT DISTINCT FROM seen.equipment
"""

GROUP_MONTHLY_PRODUCTION_SQL = """
WITH l AS (
  SELECT site, date_trunc('month', TRY_CAST(LoadingTimestamp AS TIMESTAMP))::DATE AS month,
    CASE WHEN IsOre = 1 THEN Tons END AS ore, CASE WHEN IsWaste = 1 THEN Tons END AS waste
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM truck_loads)
  UNION ALL
  SELECT site, date_trunc('month', LOAD_START_TIMESTAMP)::DATE,
    CASE WHEN kind = 'Y' THEN QUANTITY_REPORTING END, CASE WHEN kind = 'N' THEN QUANTITY_REPORTING END
  FROM (SELECT h.*, (SELECT max(MAT_ORE_FLAG) FROM site_lists s WHERE s.ListName = 'material'
                     AND s.site = h.site AND s.Id = h.MATERIAL_IDENT) AS kind
        FROM (SELECT DISTINCT * FROM cycle_hauls) h)),
b AS (SELECT * FROM l UNION ALL SELECT 'ALL', month, ore, waste FROM l),
g AS (SELECT site, month, count(*) AS loads, coalesce(sum(ore), 0) AS ore_tons, coalesce(sum(waste), 0) AS waste_tons
      FROM b WHERE month IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN ore_tons <> 0 THEN waste_tons / ore_tons END AS strip_ratio FROM g
"""

SHIFT_HANDOVER_GAPS_SQL = """
WITH g AS (
  SELECT a.site, a.ShiftId AS shift_before, b.ShiftId AS shift_after, a.SignOffTimestamp AS off, b.SignOnTimestamp AS onn
  FROM shift_log a JOIN shift_log b ON a.site = b.site AND a.SignOffTimestamp < b.SignOnTimestamp
    AND b.ShiftId = (SELECT min(ShiftId) FROM shift_log c WHERE c.site = a.site AND c.ShiftId > a.ShiftId)),
e AS (
  SELECT DISTINCT * EXCLUDE (source_file) FROM truck_loads),
s AS (
  SELECT DISTINCT * EXCLUDE (source_file) FROM status_events),
t AS (
  SELECT site, 'load' AS kind, Id AS id, TRY_CAST(FullTimestamp AS TIMESTAMP) AS event_time FROM e
  UNION ALL SELECT site, 'status', Id, make_timestamp("Timestamp" * 1000000) FROM s)
SELECT t.site, kind, id, event_time, shift_before, shift_after
FROM t JOIN g ON t.site = g.site AND event_time >= make_timestamp(off * 1000000) AND event_time < make_timestamp(onn * 1000000)
"""

SHOVEL_QUEUE_PEAKS_SQL = f"""
WITH w AS (SELECT site, Excav AS excavator, TRY_CAST(ArriveTimestamp AS TIMESTAMP) AS a, TRY_CAST(LoadingTimestamp AS TIMESTAMP) AS b FROM {_LOADS}),
d AS (SELECT site, excavator, a, b, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
      FROM w WHERE excavator IS NOT NULL AND b > a),
m AS (SELECT site, excavator, day, greatest(a, day) AS t, 1 AS n FROM d
      UNION ALL SELECT site, excavator, day, least(b, day + INTERVAL 1 DAY), -1 FROM d),
g AS (SELECT site, excavator, day, t, sum(n) AS n FROM m GROUP BY ALL),
l AS (SELECT site, excavator, day, sum(n) OVER w AS waiting, epoch_us(lead(t) OVER w) - epoch_us(t) AS length
      FROM g WINDOW w AS (PARTITION BY site, excavator, day ORDER BY t))
SELECT site, excavator, day::DATE AS day, max(waiting)::BIGINT AS most_waiting,
  coalesce(sum(length) FILTER (waiting >= 2), 0) / 1e6 AS crowded_seconds
FROM l GROUP BY ALL
"""

CYCLE_DOWNTIME_HOURS_SQL = """
WITH s AS (SELECT DISTINCT * FROM cycle_status),
r AS (SELECT s.site, s.EQUIP_IDENT, s.STATUS_CODE AS level_2, s.SUB_STATUS_CODE AS level_3,
        coalesce((SELECT replace(any_value(d.Level_1), '_R&M', '') FROM site_lists d WHERE d.ListName = 'downtime' AND d.site = s.site
                  AND d.Code = s.STATUS_CODE AND d.SubCode = s.SUB_STATUS_CODE
                  AND d.Code NOT IN ('Not Available', 'Not Applicable')), 'Unknown') AS time_model_code,
        epoch_us(END_TIMESTAMP) - epoch_us(START_TIMESTAMP) AS us
      FROM s WHERE END_TIMESTAMP >= START_TIMESTAMP
        AND EXISTS (SELECT 1 FROM site_lists u WHERE u.ListName = 'unit' AND u.TEST = 'N' AND u.site = s.site AND u.Code = s.EQUIP_IDENT))
SELECT site, 1 AS depth, time_model_code, NULL AS level_2, NULL AS level_3, sum(us) / 3.6e9 AS hours, count(*) AS events,
  count(DISTINCT EQUIP_IDENT) AS units FROM r GROUP BY site, time_model_code
UNION ALL
SELECT site, 2, time_model_code, level_2, NULL, sum(us) / 3.6e9, count(*), count(DISTINCT EQUIP_IDENT) FROM r GROUP BY site, time_model_code, level_2
UNION ALL
SELECT site, 3, time_model_code, level_2, level_3, sum(us) / 3.6e9, count(*), count(DISTINCT EQUIP_IDENT)
FROM r GROUP BY site, time_model_code, level_2, level_3
"""

SITE_AVAILABILITY_SQL = f"""
WITH s AS (SELECT site, {_UNIT} AS equipment, make_timestamp("Timestamp" * 1000000)::DATE AS day, Duration AS n,
    (SELECT lower(trim(any_value(TimeCategory))) FROM site_lists l
     WHERE l.ListName = 'time_category' AND l.SubCode = '' AND l.site = e.site AND l.Code = e.Status) AS c
  FROM {_STATUS} e WHERE "Timestamp" IS NOT NULL AND Duration >= 0),
g AS (SELECT site, equipment, day, coalesce(sum(n) FILTER (c = 'operating'), 0)::BIGINT AS operating_seconds,
    coalesce(sum(n) FILTER (c = 'delay'), 0)::BIGINT AS delay_seconds, coalesce(sum(n) FILTER (c = 'standby'), 0)::BIGINT AS standby_seconds,
    coalesce(sum(n) FILTER (c = 'down'), 0)::BIGINT AS down_seconds,
    coalesce(sum(n) FILTER (c IS NULL OR c NOT IN ('operating', 'delay', 'standby', 'down')), 0)::BIGINT AS unmapped_seconds
  FROM s GROUP BY ALL)
SELECT *, (operating_seconds + delay_seconds + standby_seconds) / nullif(operating_seconds + delay_seconds + standby_seconds + down_seconds, 0) AS availability,
  operating_seconds / nullif(operating_seconds + delay_seconds + standby_seconds, 0) AS utilisation
FROM g
"""

# Cuts each truck's day at every start and end, and asks for each piece which records cover it.
TRUCK_DAY_ACTIVITIES_SQL = f"""
WITH i AS (
  SELECT site, Truck AS truck, 5 AS p, 'dumping' AS activity, {_ts("DumpingTimestamp")} AS a, {_ts("EmptyTimestamp")} AS b FROM truck_dumps
  UNION SELECT site, Truck, 6, 'dump_queue', {_ts("ArriveTimestamp")}, {_ts("DumpingTimestamp")} FROM truck_dumps
  UNION SELECT site, Truck, 7, 'hauling', {_ts("ArriveTimestamp")} - to_seconds(FullTravelDuration), {_ts("ArriveTimestamp")} FROM truck_dumps
  UNION SELECT site, Truck, 8, 'loading', {_ts("LoadingTimestamp")}, {_ts("FullTimestamp")} FROM truck_loads
  UNION SELECT site, Truck, 9, 'shovel_queue', {_ts("ArriveTimestamp")}, {_ts("LoadingTimestamp")} FROM truck_loads
  UNION SELECT site, Truck, 10, 'returning', {_ts("AssignTimestamp")}, {_ts("ArriveTimestamp")} FROM truck_loads
  UNION SELECT site, Eqmt, list_position(['Down', 'Delay', 'Standby', 'Spare', '', '', '', '', '', '', 'Ready'], Status), Status,
    make_timestamp("Timestamp" * 1000000), make_timestamp(("Timestamp" + Duration) * 1000000)
  FROM status_events WHERE Status IN ('Down', 'Delay', 'Standby', 'Spare', 'Ready')
    AND (site, Eqmt) IN (SELECT site, Truck FROM truck_loads WHERE Truck IS NOT NULL UNION SELECT site, Truck FROM truck_dumps WHERE Truck IS NOT NULL)),
d AS (SELECT site, truck, p, activity, day, greatest(a, day) AS a, least(b, day + INTERVAL 1 DAY) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
        FROM i WHERE truck IS NOT NULL AND b > a)),
t AS (SELECT site, truck, day, a AS t FROM d UNION SELECT site, truck, day, b FROM d),
c AS (SELECT *, lead(t) OVER (PARTITION BY site, truck, day ORDER BY t) AS u FROM t),
w AS (SELECT site, truck, day, c.t, c.u, arg_min(activity, p) AS activity
  FROM c JOIN d USING (site, truck, day) WHERE d.a <= c.t AND d.b >= c.u GROUP BY ALL),
g AS (SELECT site, truck, day, activity, sum(epoch_us(u) - epoch_us(t))::BIGINT AS us FROM w GROUP BY ALL)
SELECT site, truck, day::DATE AS day, activity, us / 1e6 AS seconds FROM g
UNION ALL SELECT site, truck, day::DATE, 'unrecorded', 86400 - sum(us) / 1e6 FROM g GROUP BY ALL HAVING sum(us) < 86400000000
"""

MODEL_BENCHMARK_SQL = f"""
WITH c AS (SELECT DISTINCT upper(SRC_System) AS s, trim(Plant_No, ' ') AS plant, Equipment_Model_Name AS model FROM equipment_catalogue
           WHERE upper(trim(Global_Benchmark_Report)) = 'Y'),
l AS (SELECT *, {_ts("FullTimestamp")}::DATE AS day FROM {_LOADS})
SELECT model, count(DISTINCT site) AS sites, count(DISTINCT (site, Truck)) AS trucks, count(DISTINCT (site, Truck, day)) AS truck_days,
  count(*) AS loads, coalesce(sum(Tons), 0) AS tons, coalesce(sum(Tons), 0) / count(DISTINCT (site, Truck, day)) AS tons_per_truck_day
FROM l JOIN c ON c.s = replace(upper(l.site), '_', ' ') AND plant = Truck WHERE day IS NOT NULL GROUP BY model
"""

ORE_GRADE_BY_DESTINATION_SQL = f"""
WITH b AS (SELECT site, Id, CASE WHEN regexp_full_match(Grade, ' *[0-9]+([.][0-9]+)? *') THEN TRY_CAST(trim(Grade) AS DOUBLE) END AS g FROM {_BUCKETS}),
r AS (SELECT d.site, DumpLocation AS dump_location, {_ts("DumpingTimestamp")}::DATE AS day, Tons, g
      FROM {_DUMPS} d LEFT JOIN b ON b.site = d.site AND b.Id = d.LoadId WHERE IsOre = 1)
SELECT site, dump_location, day, coalesce(sum(Tons), 0) AS tons, coalesce(sum(Tons) FILTER (g IS NOT NULL), 0) AS graded_tons,
  sum(Tons * g) / nullif(sum(Tons) FILTER (g IS NOT NULL), 0) AS grade
FROM r WHERE day IS NOT NULL GROUP BY ALL
"""
