"""Hand-worked cases for descriptive, audit and report jobs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from rollwright import rules
from rollwright.plans.audits import account_corrections
from rollwright.plans.history import property_timeline
from rollwright.plans.landing import table_row_counts
from rollwright.plans.properties import (derived_codes, property_appraisers, property_characteristics, property_identifiers,
                                         property_profiles)
from rollwright.plans.roll_reports import certified_totals, medians, sales_ratio_study
from rollwright.plans.tag_refresh import cleanup_tags, refresh_review_tags
from rollwright.plans.taxable import flag_exemption_counts, resolve_veteran_overlap
from rollwright.sources.schemas import LEGACY_TABLES, SCHEMAS
from rollwright.sources.sinks import stamp, write_table
from tests.test_rules import table


def account(**values):
    return {"TaxYear": "2024", "PropertyKey": 1, "OwnerKey": 10, "cID": 1, "JurisdictionCd": "CAD", "JurisdictionType": "CAD"} | values


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_appraisers_and_identifiers(spark):
    aa = table(spark, "appraisal_account", [account(AppraiserId=" ab ", AppraisalDt="20240310"),
                                            account(cID=2, AppraiserId=" ", AppraisalDt="20240231"),
                                            account(PropertyKey=2, AppraiserId="x", AppraisalDt="20240310")])
    assert found(property_appraisers(aa)) == [(2024, 1, None, None), (2024, 2, "x", dt.date(2024, 3, 10))]
    py = table(spark, "property_year", [{"AuditTaxYear": "2024", "PropertyKey": 1, "MapIdCode": " 5 ", "AcctXRef": ""},
                                        {"AuditTaxYear": "2024", "PropertyKey": 1, "MapIdCode": "7", "AcctXRef": None}])
    assert found(property_identifiers(py)) == [(2024, 1, "7", None)]


def test_profiles_and_characteristics(spark):
    py = table(spark, "property_year", [
        {"AuditTaxYear": "2024", "PropertyKey": 1, "StateCd": "f1", "PropertyType": "pers", "LateRenditionPenaltyFlag": "N"},
        {"AuditTaxYear": "2024", "PropertyKey": 1, "StateCd": "L1", "PropertyType": "PERS"},
        {"AuditTaxYear": "2024", "PropertyKey": 2, "StateCd": "A1", "PropertyType": "REAL", "LateRenditionPenaltyFlag": "y"}])
    aa = table(spark, "appraisal_account", [
        account(JurisdictionCd="S2", JurisdictionType="SCHL", PropType="P", PropUsage="b1", LateRendition="Y"),
        account(JurisdictionCd="S1", JurisdictionType="SCHL", PropType="P", PropUsage="b2"),
        account(PropertyKey=2, JurisdictionCd="C9", JurisdictionType="CITY", PropType="R", PropUsage="zz")])
    assert found(property_profiles(py, aa)) == [(2024, 1, "L1", "S1", None, "F1, L1"), (2024, 2, "A1", None, "C9", "A1")]
    record = lambda key, **values: {"TaxYear": "2024", "PropertyKey": key, "DWPERSEQ": 1, "cID": 1} | values
    records = table(spark, "property_record", [
        record(1, RecordKind="personal_segment", DqBusinessType="99"), record(1, RecordKind="personal_segment", DqBusinessType="12 ", cID=2),
        record(2, RecordKind="improvement_feature", ImprovementFeatureType="util ", ImprovementFeatureCode="elec"),
        record(2, RecordKind="improvement_feature", ImprovementFeatureType="ROOF", ImprovementFeatureCode="TILE"),
        record(2, RecordKind="land_characteristic", LandCharType="ZONE", LandCharCode=" r2"),
        record(2, RecordKind="land_characteristic", LandCharType="ZONE", LandCharCode="R1")])
    assert found(property_characteristics(py, aa, records)) == [(2024, 1, "12", None, None, True), (2024, 2, None, "ELEC", "R2", True)]


def test_derived_codes(spark):
    got = derived_codes(table(spark, "appraisal_sale", [{"DWINSTYPE": " warranty  deed"}, {"DWINSTYPE": ""}]),
                        table(spark, "arb_protest", [{"TaxYear": "2024", "DWDISCODE": "w", "DWOVERMKT": "y"}]),
                        table(spark, "improvement_segment", [{"TaxYear": "2024", "DWSTRCODE": "la"}, {"TaxYear": "2023", "DWSTRCODE": "LA "}]),
                        table(spark, "exemption_qualify", [{"AuditTaxYear": "2024", "ExemptionCode": "dv00"},
                                                           {"AuditTaxYear": "2023", "ExemptionCode": "HS"}]),
                        table(spark, "appraisal_improvement", [{"TaxYear": "2024", "Class": "a1 "}, {"TaxYear": "2024", "Class": " "}]))
    reason = next(code for code, flag in rules.APPEAL_REASONS if flag == "DWOVERMKT")
    assert found(got) == [("AppealDecision", 0, "W"), ("AppealReason", 0, reason), ("BuildingClass", 0, "A1"), ("DeedType", 0, "WARRANTY DEED"), ("ExemptionCode", 2024, "DV-UD"),
                          ("SegmentType", 0, "LA")]


def test_corrections_compare_first_and_latest_version(spark):
    aa = table(spark, "appraisal_account", [account(TotalMarketVal=5, TotalTaxLevy=1), account(cID=2, TotalMarketVal=9, TotalTaxLevy=3),
                                            account(cID=3, TotalMarketVal=None, TotalTaxLevy=1), account(PropertyKey=2, TotalMarketVal=5)])
    assert found(account_corrections(aa)) == [(2024, 1, 10, "CAD", "TotalMarketVal", 1, 3, "5.00", None)]


def test_row_counts(spark):
    root = tempfile.mkdtemp(prefix="counts-", dir="/tmp")
    for name in LEGACY_TABLES:
        rows = [(None,) * len(spark.createDataFrame([], SCHEMAS[name]).columns)] * (2 if name == "appraisal_sale" else 0)
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    got = {r.table_name: (r.row_count, r.is_empty) for r in table_row_counts(spark, root).collect()}
    assert got == {n: (2, False) if n == "appraisal_sale" else (0, True) for n in LEGACY_TABLES}


def test_timeline_counts_repeated_events_once(spark):
    aa = table(spark, "appraisal_account", [account(AppraisalDt="20240310", Renditiont1="N", Renditiont1Dt="20240101",
                                                    Renditiont2=" y", Renditiont2Dt="20240102")])
    sale = table(spark, "appraisal_sale", [{"PropertyKey": 1, "SaleDate": "20240310"}] * 2 + [{"PropertyKey": 1, "SaleDate": "0"}])
    arb = table(spark, "arb_protest", [{"TaxYear": "2024", "PropertyKey": 1, "ScheduledDate": "20230501"}])
    assert found(property_timeline(aa, sale, arb)) == [
        (1, 1, dt.date(2023, 5, 1), "hearing"), (1, 2, dt.date(2024, 1, 2), "extension_2"),
        (1, 3, dt.date(2024, 3, 10), "appraisal"), (1, 4, dt.date(2024, 3, 10), "sale")]


def test_certified_totals_sum_to_all(spark):
    aa = table(spark, "appraisal_account", [account(PropType="r", TotalMarketVal=5), account(PropertyKey=2, PropType="I1", TotalMarketVal=7),
                                            account(PropertyKey=3, PropType=None)])
    tj = table(spark, "taxing_jurisdiction", [{"AuditTaxYear": "2024", "JurisdictionCode": "CAD ", "cID": 1, "JurisdictionName": " District "}])
    got = {r.property_type: (r.unit_name, r.account_count, int(r.market_total)) for r in certified_totals(aa, tj).collect()}
    assert got == {"R": ("District", 1, 5), "P": ("District", 1, 7), "OTHER": ("District", 1, 0), "ALL": ("District", 3, 12)}


def test_medians_are_exact(spark):
    from statistics import median

    groups = {"odd": [3.0, 1.0, 2.0], "even": [0.1, 0.9001, 0.9002, 7.0], "ties": [1.5] * 50 + [9.0], "one": [0.25], None: [1.0, 2.0]}
    df = spark.createDataFrame([(k, v) for k, own in groups.items() for v in own], "k string, v double")
    assert {r.k: r.m for r in medians(df, ["k"], "v", "m").collect()} == {k: median(v) for k, v in groups.items()}


def test_ratio_study_leaves_out_sales_of_several_properties(spark):
    def sale(key, price, buyer="b"):
        return {"PropertyKey": key, "SaleDate": "20240105", "DWPRICE": price, "DWSELLER1": "s", "DWBUYER1": buyer}

    sales = table(spark, "appraisal_sale", [sale(1, 100, "x"), sale(1, 50, "x"), sale(2, 100), sale(3, 100, " B"), sale(4, 200, "y")])
    aa = table(spark, "appraisal_account", [account(PropertyKey=k, TotalMarketVal=100) for k in (1, 2, 3, 4)])
    py = table(spark, "property_year", [{"AuditTaxYear": "2024", "PropertyKey": k, "StateCd": " a1"} for k in (1, 4)])
    [row] = sales_ratio_study(sales, aa, py).collect()
    assert (row.year, row.property_class, row.sale_count, row.median_ratio) == (2024, "A", 2, 0.75)
    assert abs(row.dispersion - 100 / 3) < 1e-9 and abs(row.price_differential - 0.75 / (200 / 300)) < 1e-9


def test_tag_refresh_keeps_tags_of_others(spark):
    folder = tempfile.mkdtemp(prefix="tags-", dir="/tmp")
    eq = table(spark, "exemption_qualify", [{"AuditTaxYear": y, "PropertyKey": k, "ExemptionCode": "DV11"}
                                            for y, k in (("2024", 1), ("2025", 2), ("2025", 3))])
    tag = "CVCU: DV11 -> DV-UD"
    staff = spark.createDataFrame([(1, 2025, "LOOK AGAIN"), (3, 2025, tag)], "property_key bigint, year int, tag string")
    write_table(cleanup_tags(eq, 2024).unionByName(stamp(staff, "staff")), f"{folder}/tags", partition_by=["created_by"])
    for _ in range(2):
        assert found(refresh_review_tags(spark, eq, f"{folder}/tags", f"{folder}/codes", 2025)) == [
            (1, 2025, "LOOK AGAIN", "staff"), (2, 2025, tag, "cleanup"), (3, 2025, tag, "staff")]
        assert [r.code for r in spark.read.parquet(f"{folder}/codes").collect()] == [tag]
    # Nothing left to tag: the cleanup's tags go.
    assert len(found(refresh_review_tags(spark, eq.limit(0), f"{folder}/tags", f"{folder}/codes", 2025))) == 2


def ledger(spark, *entries):
    """Made-up ledger entries of one taxable row: code, calculation type and amount."""
    return spark.createDataFrame([(2024, 1, 10, "CAD", *e) for e in entries],
                                 "year int, property_key bigint, owner_key bigint, unit_code string, exemption_code string, "
                                 "calc_type string, amount int").selectExpr(
        "* except (amount)", "cast(amount as decimal(18,2)) amount", "false as prorated")


def test_lower_veteran_entries_lose_their_amount(spark):
    got = resolve_veteran_overlap(ledger(spark, ("DVHS", "DVHS-Local", 5), ("DVHS", "DVHS-State", 6), ("DV1", "DV1", 7),
                                         ("DV2", "DV2", 8), ("HS", "HS", 9))).collect()
    assert {r.calc_type: (r.veteran_rank, int(r.amount)) for r in got} == {
        "DVHS-Local": (1, 5), "DVHS-State": (1, 6), "DV2": (3, 0), "DV1": (4, 0), "HS": (None, 9)}


def test_the_largest_entry_of_an_exemption_counts(spark):
    got = flag_exemption_counts(ledger(spark, ("HS", "HS-Local", 5), ("HS", "HS-State", 6), ("OA", "OA-State", 7), ("OA", "OA-Local", 7),
                                       ("DP", "DP-Local", None), ("DP", "DP-State", 0))).collect()
    assert {r.calc_type for r in got if r.counts} == {"HS-State", "OA-Local", "DP-State"}
