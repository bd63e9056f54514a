"""Dispatch feed family: the eleven reporting tables of a dispatch site.

Every operator takes the curated feeds of any number of sites (each row
carries its lower-case ``site`` code), joins within the site, conforms the
result to its reporting layout in one projection and removes whole-row
repeats. Site-specific behaviour comes from ``DispatchSettings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.functions import epoch_to_text, first_real, site_label, time_of_day, to_day
from haulkit.operators.cleaning import after_shift, catalogue_for_sites, enum_domain
from haulkit.operators.contracts import conform
from haulkit.operators.joins import lookup, lookup_by_label, reconcile_master, require_lookup
from haulkit.settings import DEFAULT_DISPATCH, DispatchSettings

# Code lists of the shared enum table used by the dispatch tables.
STATUS_TYPES = 19
MATERIALS = 31
CREWS = 40

# Catalogue columns copied into the equipment register, in output order
# (Plant_No and MDM_Global_Plant_No are placed separately).
CATALOGUE_HEAD = ["MDM_Global_Site_Code", "SRC_System"]
CATALOGUE_TAIL = [
    "Make_Code", "Make_Name", "Category_Code", "Category_Name", "Type_Code", "Type_Name",
    "Act_Bucket_Bowl_Size_m3", "Act_Rated_Bucket_Bowl_Capacity_t", "Act_Rated_Suspended_Load_t",
    "Equipment_Model_Code", "Equipment_Model_Name", "Equipment_Model_ID",
    "Equipment_Variant_Code", "Equipment_Variant_Name", "Equipment_Variant_ID", "Mining_Method",
    "Site_Fleet_Code", "Site_Fleet_Description", "Site_Equipment_Description",
    "Site_Production_Type_Code", "Site_Production_Type_Description", "Equipment_Is_Active",
    "Group_Performance_Report", "Equipment_Is_Hired", "Global_Benchmark_Report",
    "Benchmark_Report_Category", "Equipment_Model_Type", "Equipment_Fleet_Code", "BM_Report_Label",
]
SOURCE_MODEL_COLUMNS = [
    "Src_Model_Type_Id", "Src_Model_Type_Code", "Src_Model_Type_Description",
    "Src_Fleet_ID", "Src_Fleet_Description",
]


def _lineage(app: str, site: str = "site"):
    return [("Site_Name", site_label(site), None), ("Src_Application", F.lit(app), None)]


def equipment_spec(app: str, field_id="FieldId", is_reportable="IsReportable") -> list:
    """Layout of the equipment register (shared with the cycle family)."""
    return (
        [("Equipment_ID", "Equipment_ID", None), ("Field_Id", field_id, None)]
        + [(c, None, "string") for c in SOURCE_MODEL_COLUMNS]
        + [(c, c, None) for c in CATALOGUE_HEAD]
        + [("Is_Reportable", is_reportable, None), ("Plant_No", "Plant_No", None),
           ("MDM_Global_Plant_No", F.trim(F.col("MDM_Global_Plant_No")), None)]
        + [(c, c, None) for c in CATALOGUE_TAIL]
        + _lineage(app)
    )


def dispatch_equipment(units: DataFrame, catalogue: DataFrame,
                       settings: DispatchSettings = DEFAULT_DISPATCH) -> DataFrame:
    """Equipment register: units seen in the feed (primary and auxiliary)
    reconciled against each site's catalogue rows.

    The match is ``FieldId = trim(Plant_No)`` within the site, case exact.
    Matched, feed-only and catalogue-only units all stay; catalogue-only rows
    are stamped with their site's lineage too.
    """
    observed = units.select("site", "FieldId").distinct()
    cat = catalogue_for_sites(catalogue, observed).withColumnRenamed("site", "_msite")
    joined = reconcile_master(observed, cat, "FieldId", "Plant_No")
    return conform(joined, equipment_spec(settings.app)).distinct()


def dispatch_equipment_status(state: DataFrame, shifts: DataFrame | None,
                              settings: DispatchSettings = DEFAULT_DISPATCH) -> DataFrame:
    """Status intervals with the shift's crew, formatted start times and the
    unit (primary, or auxiliary when the primary is missing).

    With ``shifts=None`` (history exports carry no usable calendar) there is
    no crew lookup and no ``Crew_Name`` column.
    """
    state = after_shift(state, settings.cutoff_sites())
    if shifts is None:
        joined = state
    else:
        joined = lookup(state, shifts, [("site", "site"), ("ShiftId", "ShiftId")],
                        {"Crew": "_crew"})
    source_sites = settings.source_id_sites()
    source_id = F.when(F.col("site").isin(source_sites), F.col("Id")) if source_sites else None
    spec = [
        ("Status_Start_Time", time_of_day("FieldId"), None),
        ("Shift_Id", "ShiftId", "long"),
        ("Status_Start_Timestamp", epoch_to_text("Timestamp"), None),
        ("Duration_Seconds", "Duration", "long"),
        ("Equipment", first_real("Eqmt", "AuxEqmt"), None),
        ("Status_Start_Time_Seconds", "FieldTime", "int"),
        ("Delay_Reason", "FieldReason", "int"),
        ("Delay_Category_ID", "TimecatId", "long"),
        ("Flag_Codes", "FlagCodes", None),
        ("Delay_Type_Code", "StatusIdx", "int"),
        ("Crew_Name", "_crew", None),
        ("Delay_Type", "Status", None),
        ("Comment", "FieldComment", None),
        ("Operator_Id", "OperId", None),
        ("Is_Aux", "IsAuxil", "int"),
        *_lineage(settings.app),
        ("Status_End_Timestamp", None, "string"),
        ("Shift_Code", None, "string"),
        ("Shift_Date", None, "string"),
        ("Source_Id", source_id, "long"),
    ]
    if shifts is None:
        spec = [x for x in spec if x[0] != "Crew_Name"]
    return conform(joined, spec).distinct()


def dispatch_delay_reasons(reasons: DataFrame, enum: DataFrame,
                           settings: DispatchSettings = DEFAULT_DISPATCH) -> DataFrame:
    """Delay reasons with the code of their status type, found by exact
    description text in the site's status-type list."""
    types = enum_domain(enum, STATUS_TYPES)
    joined = lookup_by_label(reasons, types, [("site", "site"), ("Type", "Description")],
                             {"Id": "_type_id"})
    spec = [
        ("Delay_Reason_Id", "FieldId", None),
        ("Delay_Reason_Description", "FieldName", None),
        ("Delay_Type", "Type", None),
        ("Delay_Category", "Category", None),
        ("CategoryId", "CategoryId", None),
        ("Src_Application", F.lit(settings.app), None),
        ("Site_Name", site_label("site"), None),
        ("Id", "_type_id", "long"),
        ("Delay_Type_Code", "_type_id", "string"),
        ("Delay_Category_ID", "CategoryId", "string"),
        ("Time_Model_Code", None, "string"),
        ("Is_Active", None, "boolean"),
        ("Is_Deleted", None, "boolean"),
    ]
    return conform(joined, spec).distinct()


BUCKETS = 12


def shovel_buckets_spec(app: str, numeric_shift_start: bool = True) -> list:
    spec = [
        ("Load_Id", "Id", "long"),
        ("Crew_Name", "Crew", None),
        ("Shift_Id", "ShiftId", "long"),
        ("Transaction_Date", to_day("ShiftStartTimestamp", numeric_shift_start), "date"),
        ("Full_Shift_Name", "FullShiftName", None),
        ("Shift_Name", "ShiftName", None),
        ("Truck", "Truck", None),
        ("Excavator", "Excav", None),
        ("Grade", "Grade", None),
        ("Load_Location", "LoadLocation", None),
        ("Total_Load_Tons", "Tons", "double"),
        ("Truck_Operator_Id", "TruckOperId", None),
        ("Excavator_Operator_Id", "ExcavOperId", None),
        ("Load_Factor_Value", "LoadfactorValue", "double"),
        ("Tonnage", "Tonnage", "double"),
        ("Assign_Timestamp", "AssignTimestamp", None),
        ("Arrive_Timestamp", "ArriveTimestamp", None),
        ("Queue_Time", "QueueTime", "long"),
        ("Spotting_Timestamp", "SpottingTimestamp", None),
        ("Spot_Time", "SpotTime", "long"),
        ("Loading_Timestamp", "LoadingTimestamp", None),
        ("Loading_Time", "LoadingTime", "long"),
        ("Full_Timestamp", "FullTimestamp", None),
        ("Material_Type_ID", "MaterialTypeID", "long"),
        ("Material_Group_Id", "MaterialGroupId", "long"),
        ("Is_Ore", "IsOre", "int"),
        ("Is_Waste", "IsWaste", "int"),
        ("Is_Trammed", "IsTrammed", None),
        ("Is_Extraload", "IsExtraload", "int"),
        ("Shovel_Idle_Time", "ShovelIdleTime", "long"),
        ("Truck_Idle_Time", "TruckIdleTime", "long"),
    ]
    spec += [(f"Bucket_Tons_{k}", f"Buckettons{k}", "int") for k in range(1, BUCKETS + 1)]
    spec += [(f"Bucket_Timestamp_{k}", f"Buckettime{k}", None) for k in range(1, BUCKETS + 1)]
    return spec + _lineage(app)


def dispatch_shovel_buckets(buckets: DataFrame,
                            settings: DispatchSettings = DEFAULT_DISPATCH) -> DataFrame:
    """Shovel loads with their twelve bucket weights and times kept wide.
    The shift start (epoch seconds) becomes the transaction date in UTC."""
    buckets = after_shift(buckets, settings.cutoff_sites())
    return conform(buckets, shovel_buckets_spec(settings.app)).distinct()


def dispatch_material(enum: DataFrame, settings: DispatchSettings = DEFAULT_DISPATCH) -> DataFrame:
    """Material code list with ore and waste flags, load group and units."""
    spec = [
        ("Material_Id", "Id", "long"),
        ("Enum_Type_Id", "EnumTypeId", "long"),
        ("Idx", "Idx", "int"),
        ("Material_Description", "Description", None),
        ("Material_Abbreviation", "Abbreviation", None),
        ("Logical_Order", "LogicalOrder", "int"),
        ("Is_Ore", "IsOre", "int"),
        ("Is_Waste", "IsWaste", "int"),
        ("Load_Group", "LoadGroup", "string"),
        ("Load_Group_Name", "LoadGroupName", None),
        ("Units", "Units", "string"),
        ("Units_Name", "UnitsName", None),
        *_lineage(settings.app),
        ("is_active", None, "string"),
    ]
    return conform(enum_domain(enum, MATERIALS), spec).distinct()


def truck_loads_spec(app: str, crew: bool = True) -> list:
    spec = [
        *_lineage(app),
        ("Shift_Id", "ShiftId", "long"),
        ("Shift_Name", "_shift_name", None),
        ("Load_Id", "Id", "long"),
        ("Previous_Dump_Id", "PrevDumpId", "long"),
        ("Next_Shift_Dump_Id", "NextShiftDumpId", "long"),
        ("Truck", "Truck", None),
        ("Truck_Operator_Name", "TruckOperatorName", None),
        ("Truck_Operator_Employee_Id", "TruckOperId", None),
        ("Crew_Name", "Crew", None),
        ("Equipment", "Excav", None),
        ("Equipment_Operator_Name", "ExcavOperatorName", None),
        ("Equipment_Operator_Employee_Id", "ExcavOperId", None),
        ("Material_Id", "MaterialTypeID", "long"),
        ("Material_Description", "MaterialType", None),
        ("Load_Location_Id", "LoadLocationId", "long"),
        ("Load_Location", "LoadLocation", None),
        ("Load_Location_Unit", "LoadLocationUnit", None),
        ("Distance_Hauled", "TotalDistance", "int"),
        ("Tons", "Tons", "double"),
        ("Tonnage", "Tonnage", "double"),
        ("Truck_Size", "TruckSize", "double"),
        ("Full_Timestamp", "FullTimestamp", None),
        ("Queue_Time", "QueueTime", "long"),
        ("Assign_Timestamp", "AssignTimestamp", None),
        ("Arrive_Timestamp", "ArriveTimestamp", None),
        ("Spotting_Timestamp", "SpottingTimestamp", None),
        ("Loading_Timestamp", "LoadingTimestamp", None),
        ("Travel_Distance", "TotalDistance", "int"),
        ("Empty_Travel_Duration", "EmptyTravelDuration", "long"),
        ("Loading_Queue_Time", "QueueTime", "int"),
        ("Loading_Spot_Time", "SpotTime", "long"),
        ("Loading_Time", "LoadingTime", "long"),
        ("Expected_Empty_Travel_Duration", "ExpectedEmptyTravelDuration", "int"),
        ("Equivalent_Flat_Haul_Distance", "EquivalentFlatHaulDistance", "int"),
        ("Truck_Idle_Time", "TruckIdleTime", "long"),
        ("Shovel_Idle_Time", "ShovelIdleTime", "long"),
        ("Is_Ore", "IsOre", "int"),
        ("Is_Waste", "IsWaste", "int"),
        ("Is_Trammed", "IsTrammed", None),
        ("Is_Extra_Load", "IsExtraLoad", "int"),
    ]
    return spec if crew else [s for s in spec if s[0] != "Crew_Name"]


def dispatch_truck_loads(loads: DataFrame, shifts: DataFrame,
                         settings: DispatchSettings = DEFAULT_DISPATCH,
                         crew: bool = True) -> DataFrame:
    """Truck load events in the reporting layout, with the shift name looked
    up from the shift calendar (a shift listed twice gives two rows)."""
    loads = after_shift(loads, settings.cutoff_sites())
    joined = lookup(loads, shifts, [("site", "site"), ("ShiftId", "ShiftId")],
                    {"FullShiftSuffix": "_shift_name"})
    return conform(joined, truck_loads_spec(settings.app, crew)).distinct()


def truck_dumps_spec(app: str) -> list:
    return [
        ("Site_Name", site_label("site"), None),
        ("Shift_Id", "ShiftId", "long"),
        ("Shift_Name", "_shift_name", None),
        ("Dump_Id", "Id", "long"),
        ("Previous_Load_Id", "PrevLoadId", "long"),
        ("Next_Shift_Load_Id", "NextShiftLoadId", "long"),
        ("Truck", "Truck", None),
        ("Truck_Operator_Name", "TruckOperatorName", None),
        ("Truck_Operator_Id", "_operator_code", None),
        ("Truck_Operator_Employee_Id", "TruckOperId", None),
        ("Excavator_Equipment_Id", "_master_plant_no", None),
        ("Equipment", "Excav", None),
        ("Material_Id", "LoadId", "long"),
        ("Material_Description", "MaterialType", None),
        ("Crew_Name", "Crew", None),
        ("Blast_Location_Id", "BlastLocationId", "long"),
        ("Blast_Location", "BlastLocation", None),
        ("Dump_Location_Id", "DumpLocationId", "long"),
        ("Dump_Location", "DumpLocation", None),
        ("Dump_Region", "_region", None),
        ("Dump_Location_Unit", "DumpLocationUnit", None),
        ("Dump_Location_Unit_Type", "DumpLocationUnitType", None),
        ("Distance_Hauled", "TotalDistance", "int"),
        ("Truck_Size", "TruckSize", "double"),
        ("Load_Factor_Value", "LoadfactorValue", "double"),
        ("Tons_Raw", "Tons", "double"),
        ("Tonnage", "Tonnage", "double"),
        ("Assign_Timestamp", "AssignTimestamp", None),
        ("Arrive_Timestamp", "ArriveTimestamp", None),
        ("Dumping_Timestamp", "DumpingTimestamp", None),
        ("Empty_Timestamp", "EmptyTimestamp", None),
        ("Travel_Distance", "TotalDistance", "int"),
        ("Dumping_Queue_Time", "QueueTime", "long"),
        ("Dumping_Spot_Time", "SpotTime", "int"),
        ("Full_Travel_Duration", "FullTravelDuration", "long"),
        ("Dumping_Time", "DumpingTime", "long"),
        ("Expected_Full_Travel_Duration", "ExpectedFullTravelDuration", "int"),
        ("Equivalent_Flat_Haul_Distance", "EquivalentFlatHaulDistance", "int"),
        ("Is_Ore", "IsOre", "int"),
        ("Is_Waste", "IsWaste", "int"),
        ("Is_Trammed", "IsTrammed", None),
        ("Is_Extra_Load", "IsExtraLoad", "int"),
        ("Load_Type_Id", "LoadtypeId", "long"),
        ("Load_Type_Description", "_load_type", None),
        ("Src_Application", F.lit(app), None),
    ]


def dispatch_truck_dumps(dumps: DataFrame, shifts: DataFrame, locations: DataFrame,
                         operators: DataFrame, equipment: DataFrame, enum: DataFrame,
                         settings: DispatchSettings = DEFAULT_DISPATCH) -> DataFrame:
    """Truck dumps with shift name, dump region, operator code, the truck's
    master plant number and load type.

    ``equipment`` is this run's equipment register (``dispatch_equipment``),
    so the dumps never depend on an earlier staged copy. Dumps whose load
    type is unknown (in any code list of the site) are dropped; the other
    lookups are optional. The truck is matched to the register's untrimmed
    ``Plant_No``, so padded plant numbers never match.
    """
    dumps = after_shift(dumps, settings.cutoff_sites())
    # The only mandatory join goes first: it can only shrink the fact side.
    out = require_lookup(dumps, enum, [("site", "site"), ("LoadtypeId", "Id")],
                         {"Description": "_load_type"})
    out = lookup(out, shifts, [("site", "site"), ("ShiftId", "ShiftId")],
                 {"FullShiftSuffix": "_shift_name"})
    out = lookup(out, locations, [("site", "site"), ("DumpLocationId", "Id")],
                 {"Region": "_region"})
    out = lookup(out, operators, [("site", "site"), ("TruckOperatorId", "Id")],
                 {"FieldId": "_operator_code"})
    plants = (equipment.filter(F.col("Plant_No").isNotNull())
              .select("Site_Name", "Plant_No", "MDM_Global_Plant_No").distinct())
    out = out.withColumn("_site_label", site_label("site"))
    out = lookup(out, plants, [("_site_label", "Site_Name"), ("Truck", "Plant_No")],
                 {"MDM_Global_Plant_No": "_master_plant_no"})
    return conform(out, truck_dumps_spec(settings.app)).distinct()


def dispatch_enum(enum: DataFrame, settings: DispatchSettings = DEFAULT_DISPATCH) -> DataFrame:
    """All code lists of each site in one reporting table."""
    spec = [
        ("Enum_Id", "Id", "long"),
        ("Enum_Type_Id", "EnumTypeId", "long"),
        ("Enum_Description", "Description", None),
        ("Enum_Abbreviation", "Abbreviation", None),
        ("Src_Application", F.lit(settings.app), None),
        ("Site_Name", site_label("site"), None),
    ]
    return conform(enum, spec).distinct()


def dispatch_shift_info(shifts: DataFrame,
                        settings: DispatchSettings = DEFAULT_DISPATCH) -> DataFrame:
    """Shift calendar with every column passed through and repeats removed.
    The shift cutoff does not apply here."""
    return shifts.withColumns(
        {"Site_Name": site_label("site"), "Src_Application": F.lit(settings.app)}
    ).distinct()


def dispatch_person(operators: DataFrame,
                    settings: DispatchSettings = DEFAULT_DISPATCH) -> DataFrame:
    """Distinct operator id and name pairs, kept exactly as delivered."""
    spec = [
        ("Person_Id", "FieldId", None),
        ("Person_full_Name", "FieldName", None),
        ("Src_Application", F.lit(settings.app), None),
        ("Site_Name", site_label("site"), None),
    ]
    return conform(operators, spec).distinct()


def dispatch_crew(enum: DataFrame, settings: DispatchSettings = DEFAULT_DISPATCH) -> DataFrame:
    """Crew code list with display colours."""
    spec = [
        ("id", "Id", "long"),
        ("enum_type_id", "EnumTypeId", "long"),
        ("idx", "Idx", "int"),
        ("description", "Description", None),
        ("abbreviation", "Abbreviation", None),
        ("flags", "Flags", "int"),
        ("logical_order", "LogicalOrder", "int"),
        ("txt_color", "TxtColor", None),
        ("bg_color", "BgColor", None),
        ("site_name", site_label("site"), None),
        ("src_application", F.lit(settings.app), None),
    ]
    return conform(enum_domain(enum, CREWS), spec).distinct()
