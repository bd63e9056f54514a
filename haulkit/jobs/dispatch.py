"""Dispatch reporting tables as runnable jobs over a folder of curated feeds.

Each job reads the feeds it needs from ``tables_dir`` and returns the
reporting table for every dispatch site at once. The SQL constants state
the same results in plain SQL over the feed tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulkit.operators import dispatch as d
from haulkit.settings import DEFAULT_DISPATCH
from haulkit.sources.tables import Tables


def dispatch_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return d.dispatch_equipment(t.fleet_units, t.equipment_catalogue, DEFAULT_DISPATCH)


def dispatch_equipment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return d.dispatch_equipment_status(t.status_events, t.shift_calendar, DEFAULT_DISPATCH)


def dispatch_delay_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return d.dispatch_delay_reasons(t.delay_codes, t.code_lists, DEFAULT_DISPATCH)


def dispatch_shovel_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return d.dispatch_shovel_buckets(t.bucket_loads, DEFAULT_DISPATCH)


def dispatch_material(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.dispatch_material(Tables(spark, tables_dir).code_lists, DEFAULT_DISPATCH)


def dispatch_truck_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return d.dispatch_truck_loads(t.truck_loads, t.shift_calendar, DEFAULT_DISPATCH)


def dispatch_truck_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    equipment = d.dispatch_equipment(t.fleet_units, t.equipment_catalogue, DEFAULT_DISPATCH)
    return d.dispatch_truck_dumps(t.truck_dumps, t.shift_calendar, t.dig_locations,
                                  t.operators, equipment, t.code_lists, DEFAULT_DISPATCH)


def dispatch_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.dispatch_enum(Tables(spark, tables_dir).code_lists, DEFAULT_DISPATCH)


def dispatch_shift_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.dispatch_shift_info(Tables(spark, tables_dir).shift_calendar, DEFAULT_DISPATCH)


def dispatch_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.dispatch_person(Tables(spark, tables_dir).operators, DEFAULT_DISPATCH)


def dispatch_crew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.dispatch_crew(Tables(spark, tables_dir).code_lists, DEFAULT_DISPATCH)


# ---------------------------------------------------------------------------
# The same tables stated in SQL (DuckDB dialect) over the feed tables.

_LABEL = "replace(upper({s}), '_', ' ')"
_SITE_LABEL = _LABEL.format(s="site")
_CUTOFF = "(site <> 'granite_ridge' OR ShiftId > 171231003)"

EQUIPMENT_REGISTER_SQL = f"""
WITH observed AS (SELECT DISTINCT site, FieldId FROM fleet_units),
sites AS (SELECT DISTINCT site FROM observed),
cat AS (
  SELECT c.*, s.site AS msite FROM equipment_catalogue c
  JOIN sites s ON upper(c.SRC_System) = {_LABEL.format(s="s.site")}
  WHERE c.Plant_No IS NOT NULL
)
SELECT DISTINCT c.Equipment_ID, o.FieldId AS Field_Id,
  CAST(NULL AS VARCHAR) AS Src_Model_Type_Id, CAST(NULL AS VARCHAR) AS Src_Model_Type_Code,
  CAST(NULL AS VARCHAR) AS Src_Model_Type_Description, CAST(NULL AS VARCHAR) AS Src_Fleet_ID,
  CAST(NULL AS VARCHAR) AS Src_Fleet_Description,
  c.MDM_Global_Site_Code, c.SRC_System, c.IsReportable AS Is_Reportable, c.Plant_No,
  trim(c.MDM_Global_Plant_No) AS MDM_Global_Plant_No,
  c.Make_Code, c.Make_Name, c.Category_Code, c.Category_Name, c.Type_Code, c.Type_Name,
  c.Act_Bucket_Bowl_Size_m3, c.Act_Rated_Bucket_Bowl_Capacity_t, c.Act_Rated_Suspended_Load_t,
  c.Equipment_Model_Code, c.Equipment_Model_Name, c.Equipment_Model_ID,
  c.Equipment_Variant_Code, c.Equipment_Variant_Name, c.Equipment_Variant_ID, c.Mining_Method,
  c.Site_Fleet_Code, c.Site_Fleet_Description, c.Site_Equipment_Description,
  c.Site_Production_Type_Code, c.Site_Production_Type_Description, c.Equipment_Is_Active,
  c.Group_Performance_Report, c.Equipment_Is_Hired, c.Global_Benchmark_Report,
  c.Benchmark_Report_Category, c.Equipment_Model_Type, c.Equipment_Fleet_Code, c.BM_Report_Label,
  {_LABEL.format(s="coalesce(o.site, c.msite)")} AS Site_Name, 'DISPATCH' AS Src_Application
FROM observed o FULL OUTER JOIN cat c
  ON o.site = c.msite AND o.FieldId = trim(c.Plant_No)
"""

EQUIPMENT_STATUS_SQL = f"""
SELECT DISTINCT
  CASE WHEN regexp_matches(s.FieldId, '^[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}$')
        AND CAST(split_part(s.FieldId, ':', 1) AS INT) <= 23
        AND CAST(split_part(s.FieldId, ':', 2) AS INT) <= 59
        AND CAST(split_part(s.FieldId, ':', 3) AS INT) <= 59
       THEN lpad(split_part(s.FieldId, ':', 1), 2, '0') || ':' || lpad(split_part(s.FieldId, ':', 2), 2, '0')
            || ':' || lpad(split_part(s.FieldId, ':', 3), 2, '0') END AS Status_Start_Time,
  s.ShiftId AS Shift_Id,
  strftime(make_timestamp(s."Timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') AS Status_Start_Timestamp,
  s.Duration AS Duration_Seconds,
  coalesce(nullif(s.Eqmt, 'null'), s.AuxEqmt) AS Equipment,
  s.FieldTime AS Status_Start_Time_Seconds, s.FieldReason AS Delay_Reason,
  s.TimecatId AS Delay_Category_ID, s.FlagCodes AS Flag_Codes, s.StatusIdx AS Delay_Type_Code,
  c.Crew AS Crew_Name, s.Status AS Delay_Type, s.FieldComment AS Comment, s.OperId AS Operator_Id,
  s.IsAuxil AS Is_Aux, {_LABEL.format(s="s.site")} AS Site_Name, 'DISPATCH' AS Src_Application,
  CAST(NULL AS VARCHAR) AS Status_End_Timestamp, CAST(NULL AS VARCHAR) AS Shift_Code,
  CAST(NULL AS VARCHAR) AS Shift_Date,
  CASE WHEN s.site = 'copper_bend' THEN s.Id END AS Source_Id
FROM status_events s LEFT JOIN shift_calendar c ON s.site = c.site AND s.ShiftId = c.ShiftId
WHERE (s.site <> 'granite_ridge' OR s.ShiftId > 171231003)
"""

DELAY_REASONS_SQL = f"""
SELECT DISTINCT r.FieldId AS Delay_Reason_Id, r.FieldName AS Delay_Reason_Description,
  r.Type AS Delay_Type, r.Category AS Delay_Category, r.CategoryId,
  'DISPATCH' AS Src_Application, {_LABEL.format(s="r.site")} AS Site_Name,
  e.Id AS Id, CAST(e.Id AS VARCHAR) AS Delay_Type_Code,
  CAST(r.CategoryId AS VARCHAR) AS Delay_Category_ID, CAST(NULL AS VARCHAR) AS Time_Model_Code,
  CAST(NULL AS BOOLEAN) AS Is_Active, CAST(NULL AS BOOLEAN) AS Is_Deleted
FROM delay_codes r
LEFT JOIN (SELECT * FROM code_lists WHERE EnumTypeId = 19) e
  ON r.site = e.site AND r.Type = e.Description
"""

_BUCKETS = ", ".join(f"Buckettons{k} AS Bucket_Tons_{k}" for k in range(1, 13))
_BUCKET_TIMES = ", ".join(f"Buckettime{k} AS Bucket_Timestamp_{k}" for k in range(1, 13))

SHOVEL_BUCKETS_SQL = f"""
SELECT DISTINCT Id AS Load_Id, Crew AS Crew_Name, ShiftId AS Shift_Id,
  CAST(make_timestamp(ShiftStartTimestamp * 1000000) AS DATE) AS Transaction_Date,
  FullShiftName AS Full_Shift_Name, ShiftName AS Shift_Name, Truck, Excav AS Excavator, Grade,
  LoadLocation AS Load_Location, Tons AS Total_Load_Tons, TruckOperId AS Truck_Operator_Id,
  ExcavOperId AS Excavator_Operator_Id, LoadfactorValue AS Load_Factor_Value, Tonnage,
  AssignTimestamp AS Assign_Timestamp, ArriveTimestamp AS Arrive_Timestamp, QueueTime AS Queue_Time,
  SpottingTimestamp AS Spotting_Timestamp, SpotTime AS Spot_Time,
  LoadingTimestamp AS Loading_Timestamp, LoadingTime AS Loading_Time,
  FullTimestamp AS Full_Timestamp, MaterialTypeID AS Material_Type_ID,
  MaterialGroupId AS Material_Group_Id, IsOre AS Is_Ore, IsWaste AS Is_Waste,
  IsTrammed AS Is_Trammed, IsExtraload AS Is_Extraload, ShovelIdleTime AS Shovel_Idle_Time,
  TruckIdleTime AS Truck_Idle_Time, {_BUCKETS}, {_BUCKET_TIMES},
  {_SITE_LABEL} AS Site_Name, 'DISPATCH' AS Src_Application
FROM bucket_loads WHERE {_CUTOFF}
"""

MATERIAL_SQL = f"""
SELECT DISTINCT Id AS Material_Id, EnumTypeId AS Enum_Type_Id, Idx,
  Description AS Material_Description, Abbreviation AS Material_Abbreviation,
  LogicalOrder AS Logical_Order, IsOre AS Is_Ore, IsWaste AS Is_Waste,
  CAST(LoadGroup AS VARCHAR) AS Load_Group, LoadGroupName AS Load_Group_Name,
  CAST(Units AS VARCHAR) AS Units, UnitsName AS Units_Name,
  {_SITE_LABEL} AS Site_Name, 'DISPATCH' AS Src_Application, CAST(NULL AS VARCHAR) AS is_active
FROM code_lists WHERE EnumTypeId = 31
"""

TRUCK_LOADS_SQL = f"""
SELECT DISTINCT {_LABEL.format(s="l.site")} AS Site_Name, 'DISPATCH' AS Src_Application,
  l.ShiftId AS Shift_Id, c.FullShiftSuffix AS Shift_Name, l.Id AS Load_Id,
  l.PrevDumpId AS Previous_Dump_Id, l.NextShiftDumpId AS Next_Shift_Dump_Id, l.Truck,
  l.TruckOperatorName AS Truck_Operator_Name, l.TruckOperId AS Truck_Operator_Employee_Id,
  l.Crew AS Crew_Name, l.Excav AS Equipment, l.ExcavOperatorName AS Equipment_Operator_Name,
  l.ExcavOperId AS Equipment_Operator_Employee_Id, l.MaterialTypeID AS Material_Id,
  l.MaterialType AS Material_Description, l.LoadLocationId AS Load_Location_Id,
  l.LoadLocation AS Load_Location, l.LoadLocationUnit AS Load_Location_Unit,
  l.TotalDistance AS Distance_Hauled, l.Tons, l.Tonnage, l.TruckSize AS Truck_Size,
  l.FullTimestamp AS Full_Timestamp, l.QueueTime AS Queue_Time,
  l.AssignTimestamp AS Assign_Timestamp, l.ArriveTimestamp AS Arrive_Timestamp,
  l.SpottingTimestamp AS Spotting_Timestamp, l.LoadingTimestamp AS Loading_Timestamp,
  l.TotalDistance AS Travel_Distance, l.EmptyTravelDuration AS Empty_Travel_Duration,
  CAST(l.QueueTime AS INT) AS Loading_Queue_Time, l.SpotTime AS Loading_Spot_Time,
  l.LoadingTime AS Loading_Time, l.ExpectedEmptyTravelDuration AS Expected_Empty_Travel_Duration,
  l.EquivalentFlatHaulDistance AS Equivalent_Flat_Haul_Distance,
  l.TruckIdleTime AS Truck_Idle_Time, l.ShovelIdleTime AS Shovel_Idle_Time,
  l.IsOre AS Is_Ore, l.IsWaste AS Is_Waste, l.IsTrammed AS Is_Trammed,
  l.IsExtraLoad AS Is_Extra_Load
FROM truck_loads l LEFT JOIN shift_calendar c ON l.site = c.site AND l.ShiftId = c.ShiftId
WHERE (l.site <> 'granite_ridge' OR l.ShiftId > 171231003)
"""

TRUCK_DUMPS_SQL = f"""
WITH equipment AS ({EQUIPMENT_REGISTER_SQL}),
plants AS (SELECT DISTINCT Site_Name, Plant_No, MDM_Global_Plant_No FROM equipment
           WHERE Plant_No IS NOT NULL)
SELECT DISTINCT {_LABEL.format(s="d.site")} AS Site_Name, d.ShiftId AS Shift_Id,
  c.FullShiftSuffix AS Shift_Name, d.Id AS Dump_Id, d.PrevLoadId AS Previous_Load_Id,
  d.NextShiftLoadId AS Next_Shift_Load_Id, d.Truck, d.TruckOperatorName AS Truck_Operator_Name,
  o.FieldId AS Truck_Operator_Id, d.TruckOperId AS Truck_Operator_Employee_Id,
  p.MDM_Global_Plant_No AS Excavator_Equipment_Id, d.Excav AS Equipment,
  d.LoadId AS Material_Id, d.MaterialType AS Material_Description, d.Crew AS Crew_Name,
  d.BlastLocationId AS Blast_Location_Id, d.BlastLocation AS Blast_Location,
  d.DumpLocationId AS Dump_Location_Id, d.DumpLocation AS Dump_Location,
  g.Region AS Dump_Region, d.DumpLocationUnit AS Dump_Location_Unit,
  d.DumpLocationUnitType AS Dump_Location_Unit_Type, d.TotalDistance AS Distance_Hauled,
  d.TruckSize AS Truck_Size, d.LoadfactorValue AS Load_Factor_Value, d.Tons AS Tons_Raw,
  d.Tonnage, d.AssignTimestamp AS Assign_Timestamp, d.ArriveTimestamp AS Arrive_Timestamp,
  d.DumpingTimestamp AS Dumping_Timestamp, d.EmptyTimestamp AS Empty_Timestamp,
  d.TotalDistance AS Travel_Distance, d.QueueTime AS Dumping_Queue_Time,
  d.SpotTime AS Dumping_Spot_Time, d.FullTravelDuration AS Full_Travel_Duration,
  d.DumpingTime AS Dumping_Time, d.ExpectedFullTravelDuration AS Expected_Full_Travel_Duration,
  d.EquivalentFlatHaulDistance AS Equivalent_Flat_Haul_Distance, d.IsOre AS Is_Ore,
  d.IsWaste AS Is_Waste, d.IsTrammed AS Is_Trammed, d.IsExtraLoad AS Is_Extra_Load,
  d.LoadtypeId AS Load_Type_Id, e.Description AS Load_Type_Description,
  'DISPATCH' AS Src_Application
FROM truck_dumps d
JOIN code_lists e ON d.site = e.site AND d.LoadtypeId = e.Id
LEFT JOIN shift_calendar c ON d.site = c.site AND d.ShiftId = c.ShiftId
LEFT JOIN dig_locations g ON d.site = g.site AND d.DumpLocationId = g.Id
LEFT JOIN operators o ON d.site = o.site AND d.TruckOperatorId = o.Id
LEFT JOIN plants p ON {_LABEL.format(s="d.site")} = p.Site_Name AND d.Truck = p.Plant_No
WHERE (d.site <> 'granite_ridge' OR d.ShiftId > 171231003)
"""

ENUM_SQL = f"""
SELECT DISTINCT Id AS Enum_Id, EnumTypeId AS Enum_Type_Id, Description AS Enum_Description,
  Abbreviation AS Enum_Abbreviation, 'DISPATCH' AS Src_Application, {_SITE_LABEL} AS Site_Name
FROM code_lists
"""

SHIFT_INFO_SQL = f"""
SELECT DISTINCT *, {_SITE_LABEL} AS Site_Name, 'DISPATCH' AS Src_Application FROM shift_calendar
"""

PERSON_SQL = f"""
SELECT DISTINCT FieldId AS Person_Id, FieldName AS Person_full_Name,
  'DISPATCH' AS Src_Application, {_SITE_LABEL} AS Site_Name
FROM operators
"""

CREW_SQL = f"""
SELECT DISTINCT Id AS id, EnumTypeId AS enum_type_id, Idx AS idx, Description AS description,
  Abbreviation AS abbreviation, Flags AS flags, LogicalOrder AS logical_order,
  TxtColor AS txt_color, BgColor AS bg_color, {_SITE_LABEL} AS site_name,
  'DISPATCH' AS src_application
FROM code_lists WHERE EnumTypeId = 40
"""
