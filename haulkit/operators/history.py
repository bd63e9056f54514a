"""Dispatch reporting tables from a site's one-off, all-string history export.

History exports carry every value as text and spell NULL as ``\\N``. The
tables are cast leniently to the live feed types (bad text becomes NULL,
never an error), built with the same operators as the live feeds, and only
then is a remaining ``\\N`` turned into NULL. Because that happens after the
dedupe, two rows that differ only by ``\\N`` against NULL both stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulkit.operators import dispatch as d
from haulkit.operators.cleaning import cast_lenient, sentinel_to_null
from haulkit.settings import DEFAULT_DISPATCH, DispatchSettings

_L, _I, _D = "long", "int", "double"

# Typed columns of each history table; every other column stays text.
HISTORY_TYPES: dict[str, dict[str, str]] = {
    "status_events": {"Id": _L, "ShiftId": _L, "Duration": _L, "TimecatId": _L,
                      "FieldTime": _I, "FieldReason": _I, "StatusIdx": _I, "IsAuxil": _I},
    "code_lists": {"Id": _L, "EnumTypeId": _L, "Idx": _I, "LogicalOrder": _I, "Flags": _I,
                   "IsOre": _I, "IsWaste": _I},
    "delay_codes": {"CategoryId": _L},
    "shift_calendar": {"ShiftId": _L, "ShiftStartTimestamp": _L, "ShiftYear": _I,
                       "ShiftMonth": _I, "ShiftDay": _I, "ShiftStartSecSinceMidnight": _I,
                       "Holiday": _I, "ShiftDuration": _I},
    "operators": {"Id": _L},
    "dig_locations": {"Id": _L},
    "truck_loads": {c: _L for c in ("Id", "ShiftId", "PrevDumpId", "NextShiftDumpId",
                                    "MaterialTypeID", "LoadLocationId", "QueueTime", "SpotTime",
                                    "LoadingTime", "EmptyTravelDuration", "TruckIdleTime",
                                    "ShovelIdleTime")}
    | {c: _I for c in ("TotalDistance", "ExpectedEmptyTravelDuration",
                       "EquivalentFlatHaulDistance", "IsOre", "IsWaste", "IsExtraLoad")}
    | {c: _D for c in ("Tons", "Tonnage", "TruckSize")},
    "truck_dumps": {c: _L for c in ("Id", "ShiftId", "PrevLoadId", "NextShiftLoadId", "LoadId",
                                    "LoadtypeId", "BlastLocationId", "DumpLocationId",
                                    "QueueTime", "FullTravelDuration", "DumpingTime",
                                    "TruckOperatorId")}
    | {c: _I for c in ("TotalDistance", "SpotTime", "ExpectedFullTravelDuration",
                       "EquivalentFlatHaulDistance", "IsOre", "IsWaste", "IsExtraLoad")}
    | {c: _D for c in ("Tons", "Tonnage", "TruckSize", "LoadfactorValue")},
    "bucket_loads": {c: _L for c in ("Id", "ShiftId", "QueueTime", "SpotTime", "LoadingTime",
                                     "MaterialTypeID", "MaterialGroupId", "ShovelIdleTime",
                                     "TruckIdleTime")}
    | {c: _I for c in ("IsOre", "IsWaste", "IsExtraload")}
    | {f"Buckettons{k}": _I for k in range(1, 13)}
    | {c: _D for c in ("Tons", "Tonnage", "LoadfactorValue")},
}

HISTORY_TABLES = ["fleet_units", "equipment_catalogue", "status_events", "shift_calendar",
                  "delay_codes", "code_lists", "bucket_loads", "truck_loads", "truck_dumps",
                  "operators", "dig_locations"]


def typed_history(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Lenient casts of the all-string export to the feed types."""
    return {n: cast_lenient(df, HISTORY_TYPES.get(n, {})) for n, df in tables.items()}


def dispatch_history(tables: dict[str, DataFrame],
                     settings: DispatchSettings = DEFAULT_DISPATCH) -> dict[str, DataFrame]:
    """All eleven dispatch reporting tables from an all-string history export.

    The status table has no crew lookup, and neither it nor the truck loads
    carry ``Crew_Name``. Returns reporting-table name to DataFrame.
    """
    t = typed_history(tables)
    equipment = d.dispatch_equipment(t["fleet_units"], t["equipment_catalogue"], settings)
    built = {
        "Equipment": equipment,
        "Equipment_Status": d.dispatch_equipment_status(t["status_events"], None, settings),
        "Delay_Reason": d.dispatch_delay_reasons(t["delay_codes"], t["code_lists"], settings),
        "Shovel_Buckets": d.dispatch_shovel_buckets(t["bucket_loads"], settings),
        "Material": d.dispatch_material(t["code_lists"], settings),
        "Truck_Loads": d.dispatch_truck_loads(t["truck_loads"], t["shift_calendar"], settings,
                                              crew=False),
        "Truck_Dumps": d.dispatch_truck_dumps(t["truck_dumps"], t["shift_calendar"],
                                              t["dig_locations"], t["operators"], equipment,
                                              t["code_lists"], settings),
        "Enum": d.dispatch_enum(t["code_lists"], settings),
        "Shift_Info": d.dispatch_shift_info(t["shift_calendar"], settings),
        "person": d.dispatch_person(t["operators"], settings),
        "enum_crew": d.dispatch_crew(t["code_lists"], settings),
    }
    return {name: sentinel_to_null(df) for name, df in built.items()}
