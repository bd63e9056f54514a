"""Hand-built rows for each NULL rule and odd case of the operators. All rows,
names and codes here are made up for the tests."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from haulkit.functions import (
    epoch_to_text,
    full_name,
    is_numeric,
    lenient_cast,
    seconds_between,
    site_label,
    time_of_day,
)
from haulkit.operators import cycle, dispatch, extract, production
from haulkit.operators.cleaning import after_shift, sentinel_to_null, stamp_lineage_by_row


def col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def values(df, name=None):
    rows = df.select(name).collect() if name else df.collect()
    return [r[0] for r in rows]


def test_site_label(spark):
    assert values(col(spark, ["north_pit"]).select(site_label("v"))) == ["NORTH PIT"]


def test_lineage_by_row(spark):
    df = spark.createDataFrame([("NORTH_PIT",), ("north_pit",), ("OTHER_SITE",)], "SRC_System string")
    out = stamp_lineage_by_row(df, "SRC_System", ["NORTH_PIT", "RED_HILL"], "EXTRACT")
    assert values(out, "Site_Name") == ["NORTH_PIT", None, None]


def test_lenient_integer_cast(spark):
    df = col(spark, ["12.7", "-12.7", ".5", "1e2", "\\N", "3000000000", " 7 ", None])
    assert values(df.select(lenient_cast("v", "int"))) == [12, -12, 0, None, None, None, 7, None]


def test_shift_cutoff(spark):
    df = spark.createDataFrame([("granite_ridge", 171231003), ("granite_ridge", 171231004),
                                ("granite_ridge", None), ("red_hill", 1)], "site string, ShiftId long")
    out = after_shift(df, {"granite_ridge": 171231003})
    assert sorted(values(out, "ShiftId")) == [1, 171231004]


def test_time_of_day(spark):
    df = col(spark, ["7:5:9", "24:10:00", "--:--", "", None, "23:59:59", "12:60:00"])
    assert values(df.select(time_of_day("v"))) == ["07:05:09", None, None, None, None,
                                                   "23:59:59", None]


def test_epoch_text_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        got = values(col(spark, [0, None], "long").select(epoch_to_text("v")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["1970-01-01 00:00:00", None]


def test_seconds_between_whole_seconds(spark):
    df = spark.createDataFrame([("2018-01-01 00:00:00.9", "2018-01-01 00:00:01.1"),
                                ("2018-01-01 00:00:10", "2018-01-01 00:00:00"),
                                ("junk", "2018-01-01 00:00:00")], "a string, b string")
    assert values(df.select(seconds_between("a", "b"))) == [1, -10, None]


def test_is_numeric(spark):
    # Arabic-Indic digits are decimal digits; superscript two is not.
    df = col(spark, ["123", "", None, "-1", "1.5", " 1", "١٢", "²", "12\n"])
    assert values(df.select(is_numeric("v"))) == [True, False, False, False, False, False,
                                                  True, False, False]


def test_full_name_keeps_space(spark):
    df = spark.createDataFrame([(None, "Lee"), (None, None), ("Ann", None)], "f string, l string")
    assert values(df.select(full_name("f", "l"))) == [" Lee", " ", "Ann "]


def _catalogue(spark, rows):
    cols = ["Equipment_ID", "SRC_System", "Plant_No", "MDM_Global_Plant_No", "IsReportable"]
    cols += dispatch.CATALOGUE_HEAD[:1] + [c for c in dispatch.CATALOGUE_TAIL]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    schema = ", ".join(f"{c} {'double' if c.startswith('Act_') else 'string'}" for c in cols)
    return spark.createDataFrame(data, schema)


def test_equipment_register_outcomes(spark):
    units = spark.createDataFrame([("north_pit", "T1"), ("north_pit", "T9")],
                                  "site string, FieldId string")
    cat = _catalogue(spark, [
        {"Equipment_ID": "E1", "SRC_System": "North Pit", "Plant_No": " T1 ",
         "MDM_Global_Plant_No": " M1 "},
        {"Equipment_ID": "E2", "SRC_System": "NORTH PIT", "Plant_No": "T2"},
        {"Equipment_ID": "E3", "SRC_System": "RED HILL", "Plant_No": "T1"},
        {"Equipment_ID": "E4", "SRC_System": "NORTH PIT", "Plant_No": None},
    ])
    out = {(r["Equipment_ID"], r["Field_Id"]): r for r in
           dispatch.dispatch_equipment(units, cat).collect()}
    assert set(out) == {("E1", "T1"), ("E2", None), (None, "T9")}
    assert out[("E1", "T1")]["Plant_No"] == " T1 "
    assert out[("E1", "T1")]["MDM_Global_Plant_No"] == "M1"
    assert out[("E2", None)]["Site_Name"] == "NORTH PIT"


def _status(spark, rows):
    base = dict(Id=1, ShiftId=1, FieldId="1:2:3", Timestamp=0, Duration=5, Eqmt=None,
                AuxEqmt="A1", FieldTime=0, FieldReason=1, TimecatId=1, StatusIdx=1, IsAuxil=0,
                FlagCodes=None, Status="Down", FieldComment=None, OperId=None, site="north_pit",
                source_file="f")
    schema = ("Id long, ShiftId long, FieldId string, Timestamp long, Duration long, Eqmt string, "
              "AuxEqmt string, FieldTime int, FieldReason int, TimecatId long, StatusIdx int, "
              "IsAuxil int, FlagCodes string, Status string, FieldComment string, OperId string, "
              "site string, source_file string")
    return spark.createDataFrame([Row(**{**base, **r}) for r in rows], schema)


def test_status_unit_choice(spark):
    # copper_bend keeps the event id, so the four rows stay distinct.
    state = _status(spark, [{"Id": i, "Eqmt": e, "site": "copper_bend"}
                            for i, e in enumerate(["T1", "null", None, ""], 1)])
    shifts = spark.createDataFrame([], "site string, ShiftId long, Crew string")
    out = dispatch.dispatch_equipment_status(state, shifts).orderBy("Source_Id")
    got = sorted(values(out, "Equipment"), key=str)
    assert got == ["", "A1", "A1", "T1"]


def test_delay_reason_type_outside_status_list(spark):
    reasons = spark.createDataFrame([("100", "Refuel", "Delay", "Op", 2, "north_pit")],
                                    "FieldId string, FieldName string, Type string, "
                                    "Category string, CategoryId long, site string")
    enum = spark.createDataFrame([(7, 23, "Delay", "north_pit")],
                                 "Id long, EnumTypeId long, Description string, site string")
    r = dispatch.dispatch_delay_reasons(reasons, enum).collect()
    assert len(r) == 1 and r[0]["Id"] is None and r[0]["Delay_Type_Code"] is None


def test_history_sentinel_after_dedupe(spark):
    df = spark.createDataFrame([("a", "\\N"), ("a", None)], "k string, v string")
    out = sentinel_to_null(df.distinct())
    assert out.count() == 2 and out.distinct().count() == 1


def test_cycle_rules(spark):
    trans = spark.createDataFrame(
        [(1, "T1", dt.datetime(2018, 1, 1, 0, 0, 10), None),
         (2, "T1", dt.datetime(2018, 1, 1, 0, 0, 10), dt.datetime(2018, 1, 1, 0, 0, 0))],
        "EQUIP_STATUS_REC_IDENT long, EQUIP_IDENT string, START_TIMESTAMP timestamp, "
        "END_TIMESTAMP timestamp").withColumns({
            "site": F.lit("red_hill"), "STATUS_CODE": F.lit("1"), "SUB_STATUS_CODE": F.lit("2"),
            "SHIFT_IDENT": F.lit("1"), "SHIFT_DATE": F.lit(None).cast("date")})
    got = {r["source_id"]: r["duration_seconds"]
           for r in cycle.cycle_equipment_status(trans).collect()}
    assert got == {1: None, 2: -10}
    downtime = spark.createDataFrame(
        [("D_R&M", None, "a"), ("D_R&M", "x", "b"), ("S", "Not Applicable", "c")],
        "Level_1 string, Level_2 string, Reference_B string").withColumns({
            "site": F.lit("red_hill"), "level_3": F.lit(None).cast("string"),
            "Reference_A": F.lit("A"), "Reference_C": F.lit(None).cast("string"),
            "isactive": F.lit(True), "isdeleted": F.lit(False)})
    r = cycle.cycle_delay_reasons(downtime).collect()
    assert len(r) == 1 and r[0]["Time_Model_Code"] == "D" and r[0]["delay_type"] == "Unknown"
    assert r[0]["delay_type_code"] == "N/A"
    mat = spark.createDataFrame([("1", "Y"), ("2", "N"), ("3", None)],
                                "MAT_MATERIAL_IDENT string, MAT_ORE_FLAG string").withColumns({
        "site": F.lit("red_hill"), "MAT_DESC": F.lit("m"), "MAT_MATERIAL_GROUP": F.lit("g"),
        "MAT_ACTIVE": F.lit("Y")})
    types = spark.createDataFrame([], "site string, MAT_TYPE string, DESCRIP string")
    flags = {r["Material_Id"]: (r["Is_Ore"], r["Is_Waste"])
             for r in cycle.cycle_material(mat, types).collect()}
    assert flags == {1: (1, 0), 2: (0, 1), 3: (0, 0)}


def test_extract_deleted_marker(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "2018-01-15"), (1, None)],
                               "id long, deleted_at string").withColumn("SRC_System",
                                                                         F.lit("NORTH_PIT"))
    assert sorted(values(extract.extract_live_rows(df), "id")) == [1, 1]
    assert values(extract.extract_all_rows(df).filter("id = 2"), "deleted_at") == ["NULL"]


def test_chain_ranking_with_cycle_and_long_chain(spark):
    from haulkit.operators.chains import rank_chains
    # A chain 1 <- 2 <- ... <- 40, a cycle 100 -> 101 -> 102 -> 100, and 103
    # hanging off the cycle.
    links = [("s", 1, None)] + [("s", i, i - 1) for i in range(2, 41)]
    links += [("s", 100, 102), ("s", 101, 100), ("s", 102, 101), ("s", 103, 101)]
    df = spark.createDataFrame(links, "site string, id long, pred long")
    got = {r["load_id"]: (r["chain_head_id"], r["position"])
           for r in rank_chains(spark, df).collect()}
    assert all(got[i] == (1, i) for i in range(1, 41))
    assert all(got[i] == (None, None) for i in (100, 101, 102, 103))


def test_lineage_padding_union_and_star_join(spark):
    from haulkit.operators.cleaning import drop_null_keys, stamp_lineage
    from haulkit.operators.contracts import pad_missing
    from haulkit.operators.joins import star_join
    from haulkit.operators.sets import union_units

    df = spark.createDataFrame([("a",)], "k string")
    stamped = stamp_lineage(df, "red_hill", "DISPATCH").first()
    assert (stamped["Site_Name"], stamped["Src_Application"]) == ("RED HILL", "DISPATCH")
    padded = pad_missing(df, {"k": "string", "Crew_Name": "string", "n": "long"})
    assert padded.columns == ["k", "Crew_Name", "n"] and padded.first()["n"] is None

    cols = "FieldId string, UnitId long, Unit string, UnitType string, EqmttypeId long, Eqmttype string"
    aux = spark.createDataFrame([("DZ1", 1, "Dozer", None, 5, "D10")], cols)
    primary = spark.createDataFrame([("DZ1", 1, "Dozer", "Dozer", 5, "D10"),
                                     ("TR1", 2, "Truck", "Haul Truck", 6, "793")], cols)
    units = union_units(aux, primary)
    assert units.count() == 2 and units.filter("UnitType IS NULL").count() == 0

    fact = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], "id long, code string")
    names = spark.createDataFrame([("x", "ex"), ("z", "zed")], "code string, name string")
    kinds = spark.createDataFrame([(1, "k1"), (3, "k3")], "id long, kind string")
    out = star_join(fact, [(names, [("code", "code")], {"name": "name"}, "left"),
                           (kinds, [("id", "id")], {"kind": "kind"}, "inner")])
    assert sorted(map(tuple, out.select("id", "name", "kind").collect())) == \
        [(1, "ex", "k1"), (3, "zed", "k3")]
    assert drop_null_keys(fact, ["code"]).count() == 2


def test_settings_from_mapping():
    from haulkit.settings import DEFAULT_DISPATCH, DispatchSettings
    s = DispatchSettings.from_mapping({"sites": {"granite_ridge": {"shift_cutoff": 171231003},
                                                 "copper_bend": {"status_source_id": True}}})
    assert s == DEFAULT_DISPATCH
    assert s.cutoff_sites() == {"granite_ridge": 171231003}
    assert s.source_id_sites() == ["copper_bend"]


def test_time_text_with_a_line_end_is_no_time(spark):
    from haulkit.functions import time_of_day
    df = spark.createDataFrame([("7:5:9",), ("7:5:9\n",)], "t string")
    assert [r[0] for r in df.select(time_of_day("t")).collect()] == ["07:05:09", None]


def test_epoch_text_ignores_the_session_zone(spark):
    from haulkit.functions import epoch_to_text
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Fiji")
    try:  # 02:30 was skipped there on that day
        assert spark.range(1).select(epoch_to_text(F.lit(1509849000))).first()[0] == "2017-11-05 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_queue_peaks_over_midnight_and_touching_waits(spark):
    waits = [("s", "E1", "2018-01-01 23:50:00", "2018-01-02 00:10:00"), ("s", "E1", "2018-01-01 23:55:00", "2018-01-02 00:05:00.500"),
             ("s", "E1", "2018-01-02 00:10:00", "2018-01-02 02:30:00"),  # arrives as another one's loading starts
             ("s", "E1", "2018-01-02 03:00:00", "2018-01-02 03:00:00"), ("s", None, "2018-01-02 03:00:00", "2018-01-02 04:00:00")]
    loads = spark.createDataFrame(waits, "site string, Excav string, ArriveTimestamp string, LoadingTimestamp string")
    got = production.shovel_queue_peaks(loads).orderBy("day").collect()
    assert [(str(r.day), r.most_waiting, r.crowded_seconds) for r in got] == [("2018-01-01", 2, 300.0), ("2018-01-02", 2, 300.5)]


def test_downtime_subtotals_differ_from_null_codes(spark):
    at = lambda h: dt.datetime(2018, 1, 1, h)
    trans = spark.createDataFrame([("s", "T1", "A", None, at(0), at(2)), ("s", "T1", "A", "x", at(2), at(3)), ("s", "T2", None, None, at(0), at(4)),
                                   ("s", "TEST", "A", "x", at(0), at(9)), ("s", "T1", "A", "x", at(3), at(2))],
                                  "site string, EQUIP_IDENT string, STATUS_CODE string, SUB_STATUS_CODE string, START_TIMESTAMP timestamp, END_TIMESTAMP timestamp")
    lists = spark.createDataFrame([("s", "unit", "T1", "", "N", None), ("s", "unit", "T2", "", "N", None), ("s", "unit", "TEST", "", "Y", None),
                                   ("s", "downtime", "A", "x", None, "D_R&M")], "site string, ListName string, Code string, SubCode string, TEST string, Level_1 string")
    got = {tuple(r)[1:] for r in cycle.cycle_downtime_hours(trans, lists).collect()}
    assert got == {(1, "D", None, None, 1.0, 1, 1), (2, "D", "A", None, 1.0, 1, 1), (3, "D", "A", "x", 1.0, 1, 1),
                   (1, "Unknown", None, None, 6.0, 2, 2), (2, "Unknown", "A", None, 2.0, 1, 1), (2, "Unknown", None, None, 4.0, 1, 1),
                   (3, "Unknown", "A", None, 2.0, 1, 1), (3, "Unknown", None, None, 4.0, 1, 1)}
