"""Cycle feed family: reporting tables of a site whose dispatch system
records haul cycles (one row per load-and-dump) and status transactions.

Inputs are the cycle system's own tables (``EQUIP``, ``EQUIP_TYPE``,
``EQUIP_MODEL``, ``EQUIPMENT_STATUS_TRANS``, ``Dim_Downtime``, ``MATERIAL``,
``MATERIAL_TYPE``, ``HAUL_CYCLE_TRANS``, ``BADGE``), each with a lower-case
``site`` column; every join stays within the site. Outputs use the same
reporting layouts as the dispatch family, in the cycle system's column
spelling, and whole-row repeats are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.functions import (
    flag_equals,
    full_name,
    or_default,
    prefer_master,
    seconds_between_in,
    site_label,
    strip_pattern,
)
from haulkit.operators.cleaning import catalogue_for_sites, drop_placeholders, drop_test_units
from haulkit.operators.contracts import conform
from haulkit.operators.dispatch import CATALOGUE_HEAD, CATALOGUE_TAIL
from haulkit.operators.joins import lookup, lookup_roles, reconcile_master
from haulkit.settings import CYCLE_APP


def _lineage(app: str):
    return [("site_name", site_label("site"), None), ("src_application", F.lit(app), None)]


def cycle_equipment(equip: DataFrame, types: DataFrame, models: DataFrame,
                    catalogue: DataFrame, app: str = CYCLE_APP) -> DataFrame:
    """Equipment register of the cycle system.

    Non-test units are reconciled against each site's catalogue rows on
    ``EQUIP_IDENT = trim(Plant_No)``; a catalogued test unit therefore
    survives only as a catalogue-only row. Type and model descriptions are
    looked up, missing values get their defaults, and the catalogue's active
    flag wins over the unit's own.
    """
    units = drop_test_units(equip)
    units = lookup(units, types, [("site", "site"), ("EQP_TYPE", "EQTYPE_IDENT")],
                   {"SHORT_NAME": "_type_code", "DESCRIP": "_type_desc"})
    units = lookup(units, models, [("site", "site"), ("EQMODEL_CODE", "EQMODEL_CODE")],
                   {"MODEL_DESC": "_model_desc"})
    observed = units.select("site", "EQUIP_IDENT", "EQP_TYPE", "EQMODEL_CODE", "ACTIVE",
                            "_type_code", "_type_desc", "_model_desc")
    cat = catalogue_for_sites(catalogue, observed.select("site")).withColumnRenamed("site", "_msite")
    j = reconcile_master(observed, cat, "EQUIP_IDENT", "Plant_No")
    spec = (
        [("equipment_id", None, "string"), ("Field_Id", "EQUIP_IDENT", None),
         ("Src_Model_Type_Id", or_default(F.col("EQP_TYPE").cast("string"), "-1"), None),
         ("Src_Model_Type_Code", or_default("_type_code", "Unknown"), None),
         ("Src_Model_Type_Description", or_default("_type_desc", "Unknown"), None),
         ("Src_Fleet_ID", or_default(F.col("EQMODEL_CODE").cast("string"), "-1"), None),
         ("Src_Fleet_Description", or_default("_model_desc", "-1"), None)]
        + [(c, c, None) for c in CATALOGUE_HEAD]
        + [("Is_Reportable", "IsReportable", None), ("Plant_No", "Plant_No", None),
           ("MDM_Global_Plant_No", F.trim("MDM_Global_Plant_No"), None)]
        + [(c, prefer_master(c, "ACTIVE") if c == "Equipment_Is_Active" else c, None)
           for c in CATALOGUE_TAIL]
        + _lineage(app)
    )
    return conform(j, spec).distinct()


def cycle_equipment_status(trans: DataFrame, app: str = CYCLE_APP) -> DataFrame:
    """Status transactions as status intervals; the duration is the whole
    seconds from start to end (negative kept, NULL when either is missing)."""
    spec = [
        ("status_start_time", None, "string"),
        ("shift_id", None, "long"),
        ("status_start_timestamp", "START_TIMESTAMP", None),
        ("duration_seconds", seconds_between_in(trans, "START_TIMESTAMP", "END_TIMESTAMP"), "int"),
        ("equipment", "EQUIP_IDENT", None),
        ("delay_reason", "STATUS_CODE", None),
        ("status_start_time_seconds", None, "int"),
        ("delay_category_id", None, "string"),
        ("flag_codes", None, "string"),
        ("delay_type_code", "SUB_STATUS_CODE", None),
        ("delay_type", None, "string"),
        ("comment", None, "string"),
        ("operator_id", None, "string"),
        ("is_aux", None, "int"),
        *_lineage(app),
        ("status_end_timestamp", "END_TIMESTAMP", None),
        ("shift_code", "SHIFT_IDENT", None),
        ("shift_date", "SHIFT_DATE", None),
        ("source_id", "EQUIP_STATUS_REC_IDENT", "long"),
    ]
    return conform(trans, spec).distinct()


def cycle_delay_reasons(downtime: DataFrame, app: str = CYCLE_APP) -> DataFrame:
    """The three-level downtime hierarchy as delay reasons. Placeholder
    second-level rows are dropped; the time-model code is the first level
    with every ``_R&M`` removed."""
    rows = drop_placeholders(downtime, "Level_2")
    spec = [
        *_lineage(app),
        ("delay_reason_id", "Level_2", None),
        ("delay_reason_description", "Reference_B", None),
        ("delay_type_code", or_default("level_3", "N/A"), None),
        ("delay_type", or_default("Reference_C", "Unknown"), None),
        ("delay_category_id", "Level_1", None),
        ("delay_category", "Reference_A", None),
        ("Time_Model_Code", strip_pattern("Level_1", "_R&M"), None),
        ("Is_Active", "isactive", None),
        ("Is_Deleted", "isdeleted", None),
    ]
    return conform(rows, spec).distinct()


def cycle_material(material: DataFrame, types: DataFrame, app: str = CYCLE_APP) -> DataFrame:
    """Materials with ore and waste flags (never NULL) and the group name
    looked up by group code (several names give several rows)."""
    j = lookup(material, types, [("site", "site"), ("MAT_MATERIAL_GROUP", "MAT_TYPE")],
               {"DESCRIP": "_group_name"})
    spec = [
        ("Material_Id", "MAT_MATERIAL_IDENT", "long"),
        ("enum_type_id", None, "long"),
        ("Idx", None, "int"),
        ("Material_Description", "MAT_DESC", None),
        ("Material_Abbreviation", "MAT_DESC", None),
        ("Logical_Order", None, "int"),
        ("Is_Ore", flag_equals("MAT_ORE_FLAG", "Y"), None),
        ("Is_Waste", flag_equals("MAT_ORE_FLAG", "N"), None),
        ("Load_Group", "MAT_MATERIAL_GROUP", "string"),
        ("Load_Group_Name", "_group_name", None),
        ("Units", None, "string"),
        ("Units_Name", None, "string"),
        ("Site_Name", site_label("site"), None),
        ("Src_Application", F.lit(app), None),
        ("is_active", "MAT_ACTIVE", "string"),
    ]
    return conform(j, spec).distinct()


def cycle_truck_cycles(cycles: DataFrame, equip: DataFrame, material: DataFrame,
                       app: str = CYCLE_APP) -> DataFrame:
    """Haul cycles with the hauling and loading units looked up in the unit
    list (test units included; an unknown unit gives NULL) and the ore flags
    of the material."""
    units = equip.select("site", "EQUIP_IDENT").distinct()
    j = lookup_roles(cycles, units, {"HAULING_UNIT_IDENT": ("EQUIP_IDENT", "_truck"),
                                     "LOADING_UNIT_IDENT": ("EQUIP_IDENT", "_loader")})
    j = lookup(j, material, [("site", "site"), ("MATERIAL_IDENT", "MAT_MATERIAL_IDENT")],
               {"MAT_ORE_FLAG": "_ore_flag"})
    spec = [
        ("shift_id", "START_SHIFT_IDENT", "string"),
        ("source_load_id", "HAUL_CYCLE_REC_IDENT", "long"),
        ("shift_date", "LOAD_START_SHIFT_DATE", None),
        ("load_start_shift_id", "LOAD_START_SHIFT_IDENT", "string"),
        ("load_start_timestamp", "LOAD_START_TIMESTAMP", None),
        ("truck_operator_id", "HAULING_UNIT_BADGE_IDENT", None),
        ("load_equivalent_flat_haul_distance", "EFH_HAUL_DISTANCE", "string"),
        ("dump_location", "DUMP_LOCATION_SNAME", None),
        ("load_tonnage", "QUANTITY_REPORTING", None),
        ("load_location", "LOAD_LOCATION_SNAME", None),
        ("dump_full_travel_duration",
         seconds_between_in(cycles, "START_TIMESTAMP", "DUMP_END_TIMESTAMP"), "int"),
        ("load_travel_distance", "HAUL_DISTANCE", "string"),
        ("is_ore", flag_equals("_ore_flag", "Y"), None),
        ("is_waste", flag_equals("_ore_flag", "N"), None),
        ("material_id", "MATERIAL_IDENT", "long"),
        ("equipment", "_loader", None),
        ("truck", "_truck", None),
        ("load_tons", "QUANTITY_REPORTING", None),
        ("src_application", F.lit(app), None),
        ("site_name", site_label("site"), None),
    ]
    return conform(j, spec).distinct()


def cycle_person(badge: DataFrame, app: str = CYCLE_APP) -> DataFrame:
    """People with a composed full name (first, one space, last)."""
    spec = [
        ("person_id", "BADGE_IDENT", None),
        ("person_full_name", full_name("FIRST_NAME", "LAST_NAME"), None),
        *_lineage(app),
        ("last_name", "LAST_NAME", None),
        ("first_name", "FIRST_NAME", None),
        ("middle_initial", "MIDDLE_INITIAL", None),
        ("is_active", "ACTIVE", None),
    ]
    return conform(badge, spec).distinct()


def cycle_downtime_hours(trans: DataFrame, lists: DataFrame) -> DataFrame:
    """Hours, intervals and units for each level of the downtime hierarchy, with subtotals.

    ``depth`` tells a subtotal from a group whose code is NULL. Intervals are summed for each unit first, so that the
    subtotals work on few rows, whatever share of the intervals one code has."""
    units = lists.filter("ListName = 'unit' and TEST = 'N'").select("site", F.col("Code").alias("EQUIP_IDENT"))
    codes = (lists.filter("ListName = 'downtime' and Code not in ('Not Available', 'Not Applicable')")
             .select("site", F.col("Code").alias("STATUS_CODE"), F.col("SubCode").alias("SUB_STATUS_CODE"),
                     F.regexp_replace("Level_1", "_R&M", "").alias("model")).dropDuplicates(["site", "STATUS_CODE", "SUB_STATUS_CODE"]))
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    rows = trans.distinct().filter("END_TIMESTAMP >= START_TIMESTAMP").join(units, ["site", "EQUIP_IDENT"], "left_semi")
    per_unit = rows.join(codes, ["site", "STATUS_CODE", "SUB_STATUS_CODE"], "left").groupBy(
        "site", F.coalesce("model", F.lit("Unknown")).alias("time_model_code"), F.col("STATUS_CODE").alias("level_2"),
        F.col("SUB_STATUS_CODE").alias("level_3"), "EQUIP_IDENT").agg(
        F.sum(micros("END_TIMESTAMP") - micros("START_TIMESTAMP")).alias("micros"), F.count("*").alias("events"))
    levels = per_unit.rollup("site", "time_model_code", "level_2", "level_3").agg(
        F.grouping_id().alias("rolled"), (F.sum("micros") / 3.6e9).alias("hours"), F.sum("events").alias("events"),
        F.count_distinct("EQUIP_IDENT").alias("units"))
    # A bit is set for each column that was rolled up, the last column's being the lowest.
    depth = F.when(F.col("rolled") == 0, 3).when(F.col("rolled") == 1, 2).when(F.col("rolled") == 3, 1)
    return levels.withColumn("depth", depth).filter("depth is not null").select(
        "site", "depth", "time_model_code", "level_2", "level_3", "hours", "events", "units")
