"""Hand-worked cases for owner clusters, loaded tables that are kept current, notes, agents and zones. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from rollwright.plans.agents import agents
from rollwright.plans.assets import business_segments
from rollwright.plans.history import account_events
from rollwright.plans.inspections import inspections
from rollwright.plans.land import land_models, land_segments
from rollwright.plans.notes import note_events, property_notes
from rollwright.plans.owner_links import owner_clusters
from rollwright.plans.owner_refresh import refresh_owners
from rollwright.plans.repairs import BUILDINGS, SEGMENTS, repair_improvements
from rollwright.plans.zones import reinvestment_zones
from rollwright.sources.sinks import write_table
from tests.test_hand_worked import account, found
from tests.test_rules import table


def folder() -> str:
    return tempfile.mkdtemp(prefix="records-", dir="/tmp")


def owner(key, name, cid=1, **values):
    return {"OwnerKey": key, "cID": cid, "OwnerNameOne": name} | values


def test_owners_are_linked_through_others(spark):
    home = {"Address1": "1 Elm", "City": "Riverton", "PostalCode": "76001-0001"}
    rows = table(spark, "owner_version", [
        owner(1, "OLD NAME", cid=0), owner(1, "SMITH,  ann "), owner(2, "Smith, Ann", **home),
        owner(3, "JONES, BO", **home | {"Address1": "1  ELM", "PostalCode": "760019"}), owner(4, "OLD NAME"),
        owner(5, "SMITH, ANN", DeletedFlag="y "), owner(6, ""), owner(7, None, Address1="1 ELM", City="RIVERTON"), owner(8, "SMITH, ÁNN")])
    assert found(owner_clusters(rows.union(rows))) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (6, 6, 1), (7, 7, 1), (8, 8, 1)]
    assert found(owner_clusters(rows.limit(0))) == []


def test_owner_refresh_previews_once(spark):
    at = folder()
    write_table(table(spark, "owner_version", [owner(1, "A", City="X"), owner(2, "B")]), f"{at}/owners")
    new = table(spark, "owner_version", [owner(1, "A", City="X"), owner(1, "A ", cid=2, City=" "), owner(2, "B"), owner(3, "c", cid=3)])
    assert found(refresh_owners(spark, new, f"{at}/owners", f"{at}/first")) == [
        (1, "City", "X", None, False), (3, "OwnerNameOne", None, "c", True)]
    assert found(refresh_owners(spark, new, f"{at}/owners", f"{at}/second")) == []
    assert spark.read.parquet(f"{at}/owners").count() == 4


def test_repair_writes_only_years_that_change(spark):
    at = folder()
    money = {c: 0 for c in ("OtherCalcVal", "HomesiteAdditives", "OtherAdditives", "HomesiteExtra", "OtherExtra")}
    imp = table(spark, "appraisal_improvement", [
        {"TaxYear": str(y), "PropertyKey": 1, "ImprovementSeq": 1, "cID": 1, "PropUse": use, "HomesiteCalcVal": 9} | money
        for y, use in ((2023, "A1"), (2024, " a2x"))])
    seg = table(spark, "improvement_segment", [
        {"TaxYear": "2024", "PropertyKey": 1, "ImprovementSeq": 1, "DWSEGSEQ": n, "cID": 1, "CalculatedSize": size, "OverrideSize": 7}
        for n, size in ((1, 5), (2, 0), (3, None))])
    ddl = lambda schema: ", ".join(f"{n} {t}" for n, t in schema)
    loaded = [(2023, 1, 1, "A1", "R", 9), (2024, 1, 1, " a2x", None, 9)]
    write_table(spark.createDataFrame(loaded, "a int, b long, c int, d string, e string, f int").toDF(*[n for n, _ in BUILDINGS])
                .withColumn("flat_value", spark.range(1).selectExpr("cast(9 as decimal(18,2))").scalar()), f"{at}/b", partition_by=["year"])
    write_table(spark.createDataFrame([(2024, 1, 1, n, None, False) for n in (1, 2, 3)], ddl(SEGMENTS)), f"{at}/s", partition_by=["year"])
    files = lambda year: {f for f in spark.read.parquet(f"{at}/b").inputFiles() if f"year={year}" in f}
    before = files(2023), files(2024)
    want = [(2023, 1, 1, "A1", "R", 9, None, 0), (2024, 1, 1, "A2", "M", 9, 19, 2)]
    assert found(repair_improvements(spark, imp, seg, f"{at}/b", f"{at}/s")) == want
    after = files(2023), files(2024)
    assert after[0] == before[0] and after[1] != before[1]
    assert found(repair_improvements(spark, imp, seg, f"{at}/b", f"{at}/s")) == want
    assert (files(2023), files(2024)) == after


def test_notes(spark):
    py = table(spark, "property_year", [{"AuditTaxYear": " 2025", "PropertyKey": 1, "NotesKey": 5},
                                        {"AuditTaxYear": "2025", "PropertyKey": 2, "NotesKey": 0},
                                        {"AuditTaxYear": "2024", "PropertyKey": 3, "NotesKey": 5}])
    notes = table(spark, "note_record", [
        {"RecordKind": "note", "NotesKey": 5, "NoteSource": "PRPC", "NoteRemark": " see file ", "NOTRM2": "  "},
        {"RecordKind": "note_header", "NotesKey": 5, "NoteSeq": 1, "Subject": "VISIT ", "CreatedBy": " ", "CreatedOn": "20240229"},
        {"RecordKind": "note_header", "NotesKey": 5, "NoteSeq": 2, "Subject": None, "CreatedBy": "x", "CreatedOn": "0"},
        *[{"RecordKind": "note_detail", "NotesKey": 5, "NoteSeq": 1, "NDTSEQ": n, "NoteText": t} for n, t in ((10, "z" * 600), (2, "b "), (3, None))]])
    assert found(property_notes(py, notes)) == [(1, 5, "NoteRemark", " see file ")]
    text = "VISIT - b " + "z" * 490
    assert found(note_events(py, notes)) == [
        (p, 5, *rest) for p in (1, 3) for rest in ((1, text, dt.date(2024, 2, 29), None, "see file"), (2, None, None, "x", "see file"))]


def test_agents_without_appointment_stay(spark):
    # The helper keeps rows with a year only; agents have none.
    codes = table(spark, "code_record", [{"RecordKind": "tax_agent", "DWAGNKEY": k, "DWAGENT": "Agent ", "Address1": "1 Elm ", "Address2": "#2", "TaxYear": "0"} for k in (1, 2)])
    given = {"RecordKind": "account_agent", "PropertyKey": 7, "BeginningTs": "20240102080000", "AgentFilesNoticeOfProtest": "t ", "TaxYear": "0"}
    rows = found(agents(codes, table(spark, "property_record", [given | {"AgentKey": 1}, given | {"AgentKey": 1}, given | {"AgentKey": 9}])))
    assert rows == [(1, "Agent", "1 Elm #2", None, None, 7, dt.date(2024, 1, 2), None, None, False, False, False, False, False, True, None),
                    (2, "Agent", "1 Elm #2", *[None] * 13)]


def test_zone_of_a_property_is_the_lowest_code(spark):
    codes = table(spark, "code_record", [{"RecordKind": "zone_value", "TaxYear": "2024", "ZoneCode": z, "JurisdictionCode": "C1", "BaseYear": 2010, "BaseValue": 5}
                                         for z in ("z1", "Z2")])
    inside = table(spark, "property_record", [{"RecordKind": "property_zone", "TaxYear": "2024", "PropertyKey": 1, "ZoneCode": z} for z in ("Z2", "z1 ")])
    aa = table(spark, "appraisal_account", [account(JurisdictionCd="C1 ", TotalLandVal=3, TotalImprovementVal=4, cID=c) for c in (1, 2)])
    assert found(reinvestment_zones(inside, codes, aa)) == [(2024, "Z1", "C1", None, 2010, 5, 1, 3, 4), (2024, "Z2", "C1", None, 2010, 5, 0, 0, 0)]


def test_inspections_open_with_the_earliest_flag(spark):
    flags = spark.createDataFrame([
        (2018, 1, "T", "A"),   # before the first inspection year: ignored
        (2021, 1, "T", "A"), (2023, 1, "T", "A"), (2022, 1, "T", "B"),
        (2020, 1, "T", "Z"),   # no description
        (2020, 2, "T", "A"),   # no appraisal-district row: no inspection
        (2024, 3, "T", "A"),   # its only appraisal date is invalid: not complete
    ], "year int, PropertyKey long, flag_type string, flag_code string")
    codes = spark.createDataFrame([("T", "A", "alpha"), ("T", "B", "beta")], "flag_type string, flag_code string, description string")
    aa = spark.createDataFrame([(1, "CAD", "20220315"), (1, "CAD", "20210101"), (1, "SCHL", "20990101"), (2, "CITY", "20250101"),
                                (3, "CAD ", "2024013X")], "PropertyKey long, JurisdictionType string, AppraisalDt string")
    got = {(r.property_key, r.notes): (r.active_date, r.completed, r.reason) for r in inspections(flags, aa, codes).collect()}
    assert got == {(1, "alpha"): (dt.date(2021, 1, 1), True, "Legacy"), (1, "beta"): (dt.date(2022, 1, 1), True, "Legacy"),
                   (1, None): (dt.date(2020, 1, 1), True, "Legacy"), (3, "alpha"): (dt.date(2024, 1, 1), False, "Legacy")}


def test_account_events_take_the_given_date_first(spark):
    codes = table(spark, "code_record", [{"RecordKind": "common_code", "TaxYear": "0", "CCD_Type": t, "CCD_Code": "X", "CCD_Description": d}
                                         for t, d in (("AEVCOD", ' "RETURNED MAIL"'), ("OTHER", "no"))])
    event = {"RecordKind": "account_event", "TaxYear": "2024", "PropertyKey": 1, "BeginningTs": "20240506101500"}
    records = table(spark, "property_record", [event | {"cID": c, "AccountEventCode": code, "AccountEventOverrideDesc": text}
                                               for c, code, text in ((1, "x ", "20240229"), (1, "x ", "20240229"), (2, "Y", "20230229"))])
    assert found(account_events(records, codes)) == [(1, 2024, 1, "X", "RETURNED MAIL", dt.date(2024, 2, 29), None),
                                                     (2, 2024, 1, "Y", None, dt.date(2024, 5, 6), None)]


def test_account_event_codes_match_in_any_case_but_not_without_accents(spark):
    codes = table(spark, "code_record", [{"RecordKind": "common_code", "TaxYear": "0", "CCD_Type": "AEVCOD", "CCD_Code": c, "CCD_Description": d}
                                         for c, d in (("née ", "accent"), ("Mail", "letter"))])
    records = table(spark, "property_record", [{"RecordKind": "account_event", "TaxYear": "2024", "PropertyKey": 1, "cID": c, "AccountEventCode": code}
                                               for c, code in ((1, "NÉE"), (2, "nee"), (3, " mAIL"))])
    got = {r.event_id: (r.event_code, r.description) for r in account_events(records, codes).collect()}
    assert got == {1: ("NÉE", "accent"), 2: ("NEE", None), 3: ("MAIL", "letter")}


def test_business_segments_and_land_models(spark):
    segment = {"RecordKind": "personal_segment", "TaxYear": "2024", "PropertyKey": 1, "DWPERSEQ": 1, "RenderedValue": 0}
    rows = table(spark, "property_record", [segment | {"cID": 1, "MarketValue": 5, "PersonalPropertyDescription": "other"},
                                            segment | {"cID": 2, "MarketValue": 6, "PersonalPropertyDescription": "vehicle assets "}])
    assert found(business_segments(rows)) == [(2024, 1, 1, "VEHICLE ASSETS", "299", None, None, "F", 6, None)]
    models = land_models(table(spark, "code_record", [{"RecordKind": "land_model", "TaxYear": "2024", "ModelType": t, "ModelClass": c, "ModelKey": k}
                                                      for t, c, k in (("LOT", "C1", 1), ("AC", "C1", 2), ("TIM", "TIM1", 3))]))
    land = table(spark, "appraisal_land", [{"TaxYear": "2024", "PropertyKey": 1, "DWLNDSEQ": n, "cID": 1, "MarketClass": m, "DWACLASS": a}
                                           for n, m, a in ((1, "c1 ", "TIM1"), (2, "C9", None))])
    got = {r.land_seq: (r.market_model_type, r.market_model_key, r.special_use_model_key) for r in land_segments(land, models).collect()}
    assert got == {1: ("AC", 2, 3), 2: (None, None, None)}
