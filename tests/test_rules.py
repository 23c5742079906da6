"""Hand-worked cases for the conversion rules, with expected values written out by hand.

All rows here are made up for the tests. They cover the edges the data may not:
flags that fire with zero amounts, proration by begin and end dates, unlisted
veteran codes, identical local and state rows, a latest unit version with a
null rate, free-text lot lists, and the six-digit group hash.
"""

from __future__ import annotations

import hashlib
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from rollwright.plans.legal import legal_lots
from rollwright.plans.owners import homestead_groups
from rollwright.plans.taxable import exemption_ledger, taxable_values
from rollwright.sources.legacy import with_tax_year
from rollwright.sources.schemas import SCHEMAS, YEAR_COLUMNS


def table(spark, name: str, rows: list[dict]):
    """A legacy table of ``rows`` (unnamed columns null) with its declared schema and parsed year."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema

    def value(field, v):
        if v is None:
            return None
        if isinstance(field.dataType, DecimalType):
            return Decimal(str(v))
        if isinstance(field.dataType, (LongType, IntegerType)):
            return int(v)
        return v

    data = [tuple(value(f, r.get(f.name)) for f in schema.fields) for r in rows]
    df = spark.createDataFrame(data, schema)
    if YEAR_COLUMNS[name] is None:
        return df
    return with_tax_year(df, name).filter(F.col("year").isNotNull())


ACCOUNTS = [
    # Property 1: homestead flag ' y' with zero amounts, veteran code ' 12', absolute exemption with a blank end.
    {"TaxYear": "2023", "PropertyKey": 1, "OwnerKey": 10, "cID": 5, "JurisdictionCd": "CAD ", "JurisdictionType": "CAD",
     "UndividedIntFrac": "0.500000", "TotalMarketVal": 1000, "OtherLandVal": 100, "UnqualAgTimberLandVal": None,
     "AgLandProdVal": 1, "TimberLandProdVal": 2, "RestrictedUseTimberProdVal": 3, "ProductivityLossVal": 100,
     "LimitedAppraisedVal": 800, "HomesiteCapLossVal": 50, "TotalAppraisedVal": 700, "TotalTaxableVal": 600,
     "TotalTaxLevy": 12,
     "GenHSExemption": " y", "LocalGenHomesteadVal": 0, "StateGenHomesteadVal": 0, "GenHSExemptionPct": None,
     "GenHSExemptionBegDt": "20230101", "GenHomesteadExmEndDt": "0",
     "DVExemptionCd": " 12", "DVVal": 500, "DVExemptionPct": 0.5, "DVExemptionBegDt": "20230615",
     "DisabledVetExmEndDt": None,
     "Ov65Exemption": "N", "LocalOver65Val": 99, "StateOver65Val": 99,
     "AbsExemption": "Y", "AbsVal": 100, "AbsExemptionBegDt": None, "AbsExmEndDt": ""},
    # An older version of the same account: never used.
    {"TaxYear": " 2023", "PropertyKey": 1, "OwnerKey": 10, "cID": 4, "JurisdictionCd": "CAD", "JurisdictionType": "CAD",
     "TotalMarketVal": 1, "FreeportExemption": "Y", "FreeportVal": 7},
    # Property 2: unlisted veteran code with no amount, homestead ending in the year with equal local and state amounts.
    {"TaxYear": "2023", "PropertyKey": 2, "OwnerKey": 20, "cID": 1, "JurisdictionCd": "CAD", "JurisdictionType": "CAD",
     "UndividedIntFrac": "1,000000", "TotalMarketVal": 10, "OtherLandVal": 0, "UnqualAgTimberLandVal": 0,
     "AgLandProdVal": 0, "TimberLandProdVal": 0, "RestrictedUseTimberProdVal": 0, "ProductivityLossVal": 0,
     "LimitedAppraisedVal": 0, "HomesiteCapLossVal": 0,
     "DVExemptionCd": "ZZ", "DVVal": None, "DVExemptionBegDt": "2023013X", "DisabledVetExmEndDt": "0",
     "GenHSExemption": "Y", "LocalGenHomesteadVal": 10, "StateGenHomesteadVal": 10,
     "GenHSExemptionBegDt": "0", "GenHomesteadExmEndDt": "20231231"},
    # A year that does not parse: dropped.
    {"TaxYear": "20x3", "PropertyKey": 3, "OwnerKey": 30, "cID": 1, "JurisdictionCd": "CAD", "GenHSExemption": "Y"},
]


def test_ledger_rules(spark):
    got = {tuple(r) for r in exemption_ledger(table(spark, "appraisal_account", ACCOUNTS)).collect()}
    d = Decimal
    assert got == {
        (2023, 1, 10, "CAD", "HS", "HS-Local", d("0.00"), d("100.000000"), False),
        (2023, 1, 10, "CAD", "HS", "HS-State", d("0.00"), d("100.000000"), False),
        (2023, 1, 10, "CAD", "DV-UD", "DV-UD-Prorated", d("500.00"), d("50.000000"), True),
        (2023, 1, 10, "CAD", "EX", "EX-Prorated", d("100.00"), d("100.000000"), True),
        (2023, 2, 20, "CAD", "ZZ", "ZZ", None, d("100.000000"), False),
        (2023, 2, 20, "CAD", "HS", "HS-Prorated", d("10.00"), d("100.000000"), True),
    }


def test_value_breakdown_rules(spark):
    units = table(spark, "taxing_jurisdiction", [
        # The latest version of the unit-year has no rate, so the rate is 0, not the older 0.5.
        {"AuditTaxYear": "2023", "JurisdictionCode": "CAD ", "cID": 1, "TotalTaxRate": 0.5},
        {"AuditTaxYear": "2023", "JurisdictionCode": "CAD", "cID": 2, "TotalTaxRate": None},
    ])
    rows = {r.property_key: r for r in taxable_values(table(spark, "appraisal_account", ACCOUNTS), units).collect()}
    assert set(rows) == {1, 2}
    one, two = rows[1], rows[2]
    assert one.land_nhs_value is None  # a null component makes the sum null
    assert (one.su_value, one.appraised_value, one.limitation_value) == (6, 900, 200)
    assert (one.hs_limitation, one.cb_limitation, one.net_appraised, one.taxable_value, one.actual_tax) == (50, 150, 700, 600, 12)
    assert one.is_udi is True and two.is_udi is False
    assert (two.limitation_value, two.cb_limitation) == (0, 0)
    assert one.total_rate == 0 and two.total_rate == 0


def test_lot_rules(spark):
    py = table(spark, "property_year", [
        {"AuditTaxYear": "2023", "PropertyKey": 1, "LegalDescription": "Oak  Hills lot 12-A, 3 LOTS 1,2 blk c pt 7"},
        {"AuditTaxYear": "2023", "PropertyKey": 2, "LegalDescription": "NO MARKERS HERE"},
        {"AuditTaxYear": "2023", "PropertyKey": 3, "LegalDescription": "LOT 5"},
        {"AuditTaxYear": "2023", "PropertyKey": 4, "LegalDescription": "A LOT"},
    ])
    got = {r.property_key: (r.lots, r.block, r.subdivision) for r in legal_lots(py).collect()}
    assert got == {
        1: ("LOT 1, 2, 12-A", "C", "OAK  HILLS"),
        2: (None, None, "NO MARKERS HERE"),
        3: ("LOT 5", None, None),
        4: (None, None, "A"),
    }


def test_homestead_group_rules(spark):
    def hs(pk, owner, pct, unit="01B"):
        return {"TaxYear": "2023", "PropertyKey": pk, "OwnerKey": owner, "cID": 1, "JurisdictionCd": unit,
                "GenHSExemption": "Y", "GenHSExemptionPct": pct}

    aa = table(spark, "appraisal_account", [
        hs(2, 10, 0.25), hs(1, 10, 0.75), hs(4, 10, 0.5), hs(5, 10, 0.25, unit="CAD"), hs(3, 11, 0.25)])
    ov = spark.createDataFrame([(10, 1, "Smith, John "), (11, 1, "Doe")], "OwnerKey long, cID long, OwnerNameOne string")
    for col in ("ConfidentialOwner", "DeletedFlag", "Address1"):
        ov = ov.withColumn(col, F.lit(None).cast("string"))
    name = "LEGACY HS: 1,2"
    digest = f"{int(hashlib.md5(name.encode()).hexdigest()[:8], 16) % 1_000_000:06d}"
    got = {tuple(r) for r in homestead_groups(aa, ov).collect()}
    assert got == {("SMITH, JOHN", 2023, 1, name, digest), ("SMITH, JOHN", 2023, 2, name, digest)}


def test_asset_age_rules(spark):
    from rollwright.plans.assets import asset_depreciation

    def attr(seq, keyword, value):
        return {"AuditTaxYear": "2023", "PropertyKey": 1, "PerPropSeq": 1, "ALPSEQ": seq,
                "SegmentCategory": "furniture", "AssetListKeyword": keyword, "NumericValue": value}

    attrs = table(spark, "asset_attribute", [
        attr(1, "YEARACQ", 2020), attr(1, "UNITCOST", 100),
        attr(2, " yearacq", 0), attr(2, "HISTCOST", 50),
        attr(3, "YEARACQ", 999999999999), attr(3, "UNITCOST", 10),   # not a possible year: age unknown
        attr(4, "YEARACQ", -2147483648), attr(4, "UNITCOST", 10),    # the age would overflow: unknown too
        attr(5, "HISTCOST", 1), attr(5, "QTY", 3000),                # 0.000333 each: only the column is rounded
    ])
    steps = table(spark, "depreciation_step", [
        {"AuditTaxYear": "2023", "CategoryCode": "FURNITURE", "DepreciationScheduleCode": "B", "DSCLIF": 10,
         "DSCAGE": age, "DepreciationFactor": factor}
        for age, factor in ((0, 1), (2, 80), (5, 0.5))])
    rows = asset_depreciation(attrs, steps).collect()
    got = {r.asset_seq: (r.age, float(r.factor), float(r.unit_value)) for r in rows}
    assert got == {1: (3, 0.8, 80.0), 2: (0, 1.0, 50.0), 3: (0, 1.0, 10.0), 4: (0, 1.0, 10.0), 5: (0, 1.0, 0.0)}
    assert {r.asset_seq: (float(r.unit_cost), int(r.total_value)) for r in rows}[5] == (0.0, 1)


def test_owner_name_rules(spark):
    from rollwright.plans.owners import owners

    def owner(key, cid, name, conf=None, deleted=None, country=None):
        return {"OwnerKey": key, "cID": cid, "OwnerNameOne": name, "ConfidentialOwner": conf, "DeletedFlag": deleted,
                "Country": country, "Address1": "1 MAIN ST"}

    ov = table(spark, "owner_version", [
        owner(1, 1, "SMITH, JOHN & MARY ", country=" us"),
        owner(2, 1, "ACME PIPELINE LLC", conf="f", country="Canada "),
        owner(3, 1, "DOE, JANE, TRUSTEE", conf="t "),
        owner(4, 1, "JONES & SONS"),
        owner(5, 1, "SMITH , JOHN &", country=""),
        owner(6, 2, "GONE, GARY", deleted="y"), owner(6, 1, "KEPT, KIM"),   # the latest version is deleted
    ])
    got = {r.owner_id: tuple(r)[1:] for r in owners(ov).collect()}
    assert got == {
        1: ("SMITH, JOHN & MARY", "SMITH", "JOHN", "MARY", False, "USA", False),
        2: ("ACME PIPELINE LLC", "ACME PIPELINE LLC", "ACME PIPELINE LLC", None, False, "Canada", True),
        3: ("CONFIDENTIAL OWNER", "DOE", "TRUSTEE", None, True, "USA", False),
        4: ("JONES & SONS", "JONES & SONS", "JONES", "SONS", False, "USA", False),
        5: ("SMITH , JOHN &", "SMITH", "JOHN", None, False, "USA", False),
    }


def test_owner_address_rules(spark):
    from rollwright.plans.owners import owner_addresses

    def addr(key, a1, a2=None, a3=None, att=None, postal=None, cid=1, deleted=None):
        return {"OwnerKey": key, "cID": cid, "OwnerNameOne": "X", "DeletedFlag": deleted, "Attention": att,
                "Address1": a1, "Address2": a2, "Address3": a3, "PostalCode": postal}

    ov = table(spark, "owner_version", [
        addr(1, "% JOHN DOE", "PO BOX 5", att="Jane Roe ", postal="123456789"),
        addr(2, "% ACME", "#200", "10 MAIN ST"),
        addr(3, "PMB 12", "400 ELM", "STE 9", postal="75001"),
        addr(4, "123 OAK ST", "  ", postal=" 12345-6789 "),
        addr(5, "JOHN SMITH", "55 PINE", "APT 2"),
        addr(6, "1 OLD RD", cid=1), addr(6, "9 NEW RD", cid=2, deleted="Y"),   # latest version, deleted or not
    ])
    got = {r.owner_id: tuple(r)[1:] for r in owner_addresses(ov).collect()}
    assert got == {
        1: ("Jane Roe", "PO BOX 5", "12345-6789", True),
        2: ("% ACME", "10 MAIN ST #200", None, True),
        3: (None, "PMB 12 400 ELM STE 9", "75001", True),
        4: (None, "123 OAK ST", "12345-6789", False),
        5: ("JOHN SMITH", "55 PINE APT 2", None, True),
        6: (None, "9 NEW RD", None, False),
    }


def test_appeal_rules(spark):
    import datetime as dt
    import json

    from rollwright.plans.appeals import appeal_events, appeals

    def case(key, **kw):
        return {"TaxYear": "2023", "PropertyKey": key * 10, "ARB_CaseKey": key, "DWNOTCVAL": 100, **kw}

    rows = [
        case(1, ScheduledDate="20230510", HearingStartTime=930, HearingEndTime=1045, ArbDispositionDate="20230601",
             SelectedValue=None, DWDISCODE=" ", DWDISRSN1=" A ", DWDISRSN2="", DWDISRSN3="B", DWPROTEST="x" * 600,
             DWNOTINJD="   ", DWAPRID=" "),
        case(2, ScheduledDate="0", HearingStartTime=900, ArbDispositionDate="0", SelectedValue=5, DWDISCODE=" AG "),
        case(3, ScheduledDate="20230230", HearingStartTime=0, ArbDispositionDate="2023063X", DWOTHERRD=" late ",
             DWAPRID=" R7 "),
    ]
    got = {r.case_key: r for r in appeals(table(spark, "arb_protest", rows)).collect()}
    one, two, three = got[1], got[2], got[3]
    assert (one.scheduled_date, one.hearing_start, one.hearing_end) == (
        dt.date(2023, 5, 10), dt.datetime(2023, 5, 10, 9, 30), dt.datetime(2023, 5, 10, 10, 45))
    assert (one.finalised, one.final_value, one.disposition) == (True, 0, None)
    assert (two.scheduled_date, two.hearing_start, two.finalised, two.final_value, two.disposition) == (
        None, None, False, None, "AG")
    assert (three.scheduled_date, three.hearing_start, three.finalised) == (None, None, False)

    events = {(r.case_key, r.kind): r for r in appeal_events(table(spark, "arb_protest", rows)).collect()}
    assert set(events) == {(1, "disposition"), (1, "protest"), (3, "other")}
    assert events[(1, "disposition")].text == "A B"
    assert events[(1, "protest")].text == "x" * 500
    assert events[(1, "protest")].event_date == dt.date(2023, 6, 1) and events[(1, "protest")].appraiser is None
    assert (events[(3, "other")].text, events[(3, "other")].appraiser, events[(3, "other")].event_date) == ("late", "R7", None)
    assert json.loads(events[(3, "other")].payload) == {"kind": "other", "text": "late"}


def test_deed_and_sale_rules(spark):
    import datetime as dt

    from rollwright.plans.sales import deeds, sale_properties, sales

    cols = ("PropertyKey", "DWVOLUME", "RecordingPage", "DWINSTNUM", "DWINSTYPE", "DWSELLER1", "DWBUYER1", "DeedDate",
            "SaleDate", "DWPRICE", "DWCONFSAL")
    raw = [
        (1, " 12 ", "34", "000", "wd", "smith  john", "DOE JANE ", "20230105", "20230110", 100, "y"),
        (2, "12", " 34", "0", "WD ", "SMITH JOHN", "doe jane", "20230105", "20230110", 150, "N"),
        (2, "12", " 34", "0", "WD ", "SMITH JOHN", "doe jane", "20230105", "20230110", 150, "N"),  # exact repeat
        (3, None, None, None, "QC", "A", "B", "0", "20230301", None, None),
        (3, None, None, "", "QC", "A", "B", "bad", "bad", 10, "Y"),
    ]
    sale = table(spark, "appraisal_sale", [dict(zip(cols, r)) for r in raw])
    d = dt.date
    assert {tuple(r) for r in deeds(sale).collect()} == {
        ("12", "34", None, "SMITH JOHN", "DOE JANE", d(2023, 1, 5), "WD", 2),
        (None, None, None, "A", "B", d(2023, 3, 1), "QC", 1),
        (None, None, None, "A", "B", None, "QC", 1),
    }
    got = {(r.seller, r.sale_date): (r.volume, r.page, r.instrument_number, r.buyer,
                                     None if r.price is None else float(r.price), r.confirmed, r.multi_property)
           for r in sales(sale).collect()}
    assert got == {
        ("SMITH JOHN", d(2023, 1, 10)): ("12", "34", None, "DOE JANE", 150.0, True, True),
        ("A", d(2023, 3, 1)): (None, None, None, "B", None, False, False),
    }
    assert {tuple(r) for r in sale_properties(sale).collect()} == {
        (1, d(2023, 1, 10), "SMITH JOHN", "DOE JANE"), (2, d(2023, 1, 10), "SMITH JOHN", "DOE JANE"),
        (3, d(2023, 3, 1), "A", "B"),
    }


def test_subdivision_rules(spark):
    from rollwright.plans.legal import audit_ambiguous_subdivisions, subdivisions

    def prop(year, pk, xref, legal):
        return {"AuditTaxYear": str(year), "PropertyKey": pk, "AcctXRef": xref, "LegalDescription": legal}

    py = table(spark, "property_year", [
        prop(2023, 1, "12345678", "OAK HILLS LOT 1"),
        prop(2023, 2, " 12399-1", "OAK HILLS LOT 2"),     # a hyphen: no prefix
        prop(2022, 3, "12399000", "oak hills lots 3"),
        prop(2023, 4, "45678000", "PINE LOT 1"),          # starts with 4: no prefix
        prop(2023, 5, "12345000", "PINE BLK 2 LOT 3"),
        prop(2023, 6, "1234", "ELM LOT 1"),               # fewer than five digits
        prop(2023, 7, "22222000", "LOT 9"),               # empty name
    ])
    assert {tuple(r) for r in subdivisions(py).collect()} == {
        (2023, "OAK HILLS", "12345", "12345,12399"),
        (2022, "OAK HILLS", "12399", "12345,12399"),
        (2023, "PINE BLK 2", "12345", "12345"),
    }
    assert {tuple(r) for r in audit_ambiguous_subdivisions(py).collect()} == {
        (2023, "12345", 2, "OAK HILLS; PINE BLK 2")}


def test_long_prefix_lists_do_not_pile_up(spark):
    from rollwright.plans.legal import subdivisions

    # One name with 15,000 prefixes: its rows hold 1.35 GB of lists together, more than the session's memory.
    py = spark.range(15000).selectExpr("2023 as year", "cast(10000 + id as string) as AcctXRef", "'OAK HILLS LOT 1' as LegalDescription")
    found = subdivisions(py).selectExpr("count(*)", "min(length(prefixes))", "max(length(prefixes))", "count(distinct prefix)").first()
    assert tuple(found) == (15000, 89999, 89999, 15000)


def test_property_account_rules(spark):
    from rollwright.plans.properties import property_accounts

    def acct(year, pk, owner, code, cid=1, share="1", ptype="R", market=100, loss=10, cap=None, jtype=None):
        return {"TaxYear": str(year), "PropertyKey": pk, "OwnerKey": owner, "cID": cid, "JurisdictionCd": code,
                "JurisdictionType": jtype or code, "PropType": ptype, "UndividedIntFrac": share,
                "TotalMarketVal": market, "ProductivityLossVal": loss, "HomesiteCapVal": cap}

    aa = table(spark, "appraisal_account", [
        acct(2023, 1, 10, "CAD", share=" 0.5 ", cap=900), acct(2023, 1, 10, "S1", jtype="SCHL", share="0.1"),
        acct(2022, 1, 10, "CAD", cap=1000),
        acct(2023, 2, 20, "C1", jtype="CNTY", ptype="MN", share="0.25"), acct(2023, 2, 20, "S1", jtype="SCHL"),
        acct(2023, 3, 30, "S1", jtype="SCHL", cid=1, share="0.2"), acct(2023, 3, 30, "S1", jtype="SCHL", cid=2, share="abc"),
        acct(2023, 4, 0, "CAD"),                                     # no owner
        acct(2023, 5, 50, "CAD"), acct(2022, 5, 50, "S1", jtype="SCHL", cap=500),   # prior source in another unit
        acct(2023, 6, 60, "CAD", share="1,000000"),                  # a decimal comma
        acct(2023, 7, 70, "CAD", share="1,000,000"),                 # thousands: too large
    ])
    got = {(r.property_key, r.year): (None if r.owner_pct is None else float(r.owner_pct), float(r.market_value),
                                      float(r.appraised_value), None if r.cap_value is None else float(r.cap_value),
                                      float(r.allowed_increase), float(r.max_value))
           for r in property_accounts(aa).collect()}
    assert got == {
        (1, 2023): (50.0, 100.0, 90.0, 900.0, 100.0, 1100.0),
        (1, 2022): (100.0, 100.0, 90.0, 1000.0, 0.0, 0.0),
        (2, 2023): (100.0, 100.0, 90.0, None, 0.0, 0.0),
        (3, 2023): (None, 100.0, 90.0, None, 0.0, 0.0),
        (5, 2023): (100.0, 100.0, 90.0, None, 0.0, 0.0),
        (5, 2022): (100.0, 100.0, 90.0, 500.0, 0.0, 0.0),
        (6, 2023): (100.0, 100.0, 90.0, None, 0.0, 0.0),
        (7, 2023): (None, 100.0, 90.0, None, 0.0, 0.0),
    }


def test_unit_rules(spark):
    from rollwright.plans.units import taxing_units, unit_exemptions, unit_tax_rates

    def unit(year, code, cid, name, jtype, rate=None, ceiling=None, **grants):
        return {"AuditTaxYear": year, "JurisdictionCode": code, "cID": cid, "JurisdictionName": name,
                "JurisdictionType": jtype, "TotalTaxRate": rate, "FrozenTaxCeilingFlag": ceiling, **grants}

    tj = table(spark, "taxing_jurisdiction", [
        unit("2019", "OLD", 1, "Old District", "ESD"),                       # last seen before the window
        unit("2024", "C1 ", 1, "City One", "CITY", rate=0.4, ceiling="y"),
        unit("2024", "C1", 2, " City One Renamed ", "CITY", rate=0.45, LocalGenHSPctGrnt=0.2, LocalGenHSValGrnt=0,
             StateGenHSValGrnt=None, LocalOV65ValGrnt=3000, StateOV65ValGrnt=0, LocalDPValGrnt=0, StateDPValGrnt=0),
        unit("2023", "C1", 9, "City One Before", "CITY"),
        unit("2024", "ZZ", 1, "Odd", "ABCD"),
    ])
    units = {r.unit_code: tuple(r)[1:] for r in taxing_units(tj).collect()}
    assert units == {
        "OLD": ("Old District", "ESD", "Emergency Services", 2019, False),
        "C1": ("City One Renamed", "CITY", "City", 2024, True),
        "ZZ": ("Odd", "ABCD", None, 2024, True),
    }
    rates = {(r.unit_code, r.year): (None if r.total_rate is None else float(r.total_rate), r.has_ceiling)
             for r in unit_tax_rates(tj).collect()}
    assert rates[("C1", 2024)] == (0.45, False)   # the latest version wins, flag and all
    exemptions = {(r.unit_code, r.year, r.exemption_code): (float(r.local_amount), float(r.state_amount),
                                                            None if r.local_percent is None else float(r.local_percent))
                  for r in unit_exemptions(tj).collect()}
    assert exemptions == {("C1", 2024, "OV65"): (3000.0, 0.0, None)}


def test_property_rules(spark):
    import datetime as dt

    from rollwright.plans.properties import (account_churn, market_values, prior_year_values, properties,
                                             situs_addresses)

    def cad(year, pk, cid=1, code="CAD", owner=1, **kw):
        return {"TaxYear": str(year), "PropertyKey": pk, "OwnerKey": owner, "cID": cid, "JurisdictionCd": code,
                "JurisdictionType": code, **kw}

    aa = table(spark, "appraisal_account", [
        cad(2023, 1, PropType=" R", PropUsage=" M3", TaxDeferralDt="20220301", LateRendition=" n",
            LimitedAppraisedVal=0, TotalAppraisedVal=500, HomesiteNewPersonalVal=1, OtherNewPersonalVal=None,
            AppraisalDt="20230230", TotalMarketVal=100),
        cad(2023, 2, PropType="Industrial", TaxDeferralDt="0", LateRendition=None, LimitedAppraisedVal=300,
            TotalAppraisedVal=500, HomesiteNewPersonalVal=1, OtherNewPersonalVal=2, AppraisalDt="20230115"),
        cad(2023, 3, cid=1, PropType="M"), cad(2023, 3, cid=2, PropType="X"),
        cad(2023, 4, code="SCHL"),
    ])
    py = table(spark, "property_year", [
        {"AuditTaxYear": "2023", "PropertyKey": 1, "ACCSTS": " prot"},
        {"AuditTaxYear": "2023", "PropertyKey": 2, "ACCSTS": "ACTV"},
    ])
    d = dt.date
    got = {r.property_key: tuple(r)[2:] for r in properties(aa, py).collect()}
    assert got == {1: ("MH", d(2022, 3, 1), True, False), 2: ("P", None, False, True), 3: (None, None, False, True)}
    mv = {r.property_key: (None if r.appraised_value is None else float(r.appraised_value),
                           None if r.new_business_value is None else float(r.new_business_value), r.appraisal_date)
          for r in market_values(aa).collect()}
    assert mv[1] == (500.0, None, None) and mv[2] == (300.0, 3.0, d(2023, 1, 15)) and 4 not in mv

    situs = table(spark, "appraisal_account", [
        cad(2023, 1, SitusStNum="12", SitusStName="Main St ", SitusCity="Town"),
        cad(2023, 1, code="SCHL", SitusStNum=" 12", SitusStName="Main St", SitusCity="Town"),
        cad(2023, 1, code="CITY", SitusStNum="5", SitusStName="Elm", SitusCity=" "),
    ])
    assert {tuple(r)[2:] for r in situs_addresses(situs).collect()} == {
        ("12", "Main St", "Town", False), ("5", "Elm", None, True)}

    churn = table(spark, "appraisal_account", [
        cad(2019, 1, owner=10), cad(2020, 1, owner=10), cad(2021, 2, owner=20), cad(2023, 1, owner=10),
        cad(2023, 1, owner=10, code="SCHL")])
    assert {tuple(r) for r in account_churn(churn).collect()} == {
        (2021, 1, 10, "dropped"), (2021, 2, 20, "added"), (2022, 2, 20, "dropped"), (2023, 1, 10, "added"),
        (2024, 1, 10, "dropped")}

    values = table(spark, "appraisal_account", [
        cad(2021, 1, TotalMarketVal=100), cad(2022, 1, TotalMarketVal=150), cad(2022, 1, code="SCHL", TotalMarketVal=1),
        cad(2024, 1, TotalMarketVal=200)])
    prior = {r.year: (None if r.prior_value is None else float(r.prior_value),
                      None if r.change is None else float(r.change)) for r in prior_year_values(values).collect()}
    assert prior == {2021: (None, None), 2022: (100.0, 50.0), 2024: (None, None)}


def test_quarantine_and_catalog_rules(spark):
    from rollwright.plans.audits import validate_accounts
    from rollwright.plans.properties import code_catalog, property_taxing_units, valuations

    schema = spark.createDataFrame([], SCHEMAS["appraisal_account"]).schema

    def raw(cid, year, market, share, appraised):
        row = {"cID": cid, "PropertyKey": cid * 10, "TaxYear": year, "TotalMarketVal": market,
               "UndividedIntFrac": share, "AppraisalDt": appraised}
        return tuple(Decimal(str(row[f.name])) if f.name == "TotalMarketVal" and row[f.name] is not None
                     else row.get(f.name) for f in schema.fields)

    rows = [raw(1, " 2023", 5, "0,5", "20230101"), raw(2, "20x3", None, " ", "20230230"),
            raw(2, "20x3", None, " ", "20230230"), raw(3, "2023", 1, "1", "0"), raw(4, "2023", 1, None, None)]
    clean, failed = validate_accounts(spark.createDataFrame(rows, schema))
    assert {tuple(r) for r in failed.collect()} == {
        (1, 10, "bad_share", "0,5"), (2, 20, "bad_year", "20x3"), (2, 20, "null_market", None),
        (2, 20, "bad_date", "20230230")}
    assert sorted(r.cID for r in clean.collect()) == [3, 4] and clean.columns == [f.name for f in schema.fields]

    def acct(pk, code, jtype, cid=1, owner=1, **kw):
        return {"TaxYear": "2023", "PropertyKey": pk, "OwnerKey": owner, "cID": cid, "JurisdictionCd": code,
                "JurisdictionType": jtype, **kw}

    aa = table(spark, "appraisal_account", [
        acct(1, "cad ", "CAD", cid=1), acct(1, "cad", "APPR ", cid=2, owner=2), acct(1, "CAD", "CAD"),
        acct(2, "CAD", "CAD", PropType="R", PropUsage="M3", TotalMarketVal=10, TotalLandVal=4, TotalImprovementVal=6),
        acct(3, "CAD", "CAD", PropType="Mineral", TotalMarketVal=7),
        acct(4, "CAD", "CAD", PropType="P", TotalMarketVal=8),
        acct(5, "CAD", "CAD", PropType="U"),
    ])
    units = {(r.property_key, r.unit_code): r.unit_type for r in property_taxing_units(aa).collect()}
    assert units[(1, "cad")] == "APPR" and units[(1, "CAD")] == "CAD" and len([k for k in units if k[0] == 1]) == 2
    vals = {(r.property_key, r.value_type): (r.is_primary, float(r.market_value)) for r in valuations(aa).collect()
            if r.market_value is not None}
    assert vals == {(2, "cost-local"): (False, 10.0), (2, "flat"): (True, 10.0), (3, "flat"): (True, 7.0),
                    (4, "bpp"): (False, 8.0)}

    py = table(spark, "property_year", [
        {"AuditTaxYear": "2023", "PropertyKey": 1, "PropertyType": " real"},
        {"AuditTaxYear": "2024", "PropertyKey": 1, "PropertyType": "REAL"},
        {"AuditTaxYear": "2023", "PropertyKey": 2, "PropertyType": "UTIL"},
        {"AuditTaxYear": "2023", "PropertyKey": 3, "PropertyType": " "},
    ])
    imp = table(spark, "appraisal_improvement", [
        {"TaxYear": "2023", "PropertyKey": 1, "ImprovementSeq": 1, "cID": 1, "Class": " r1 "},
        {"TaxYear": "2023", "PropertyKey": 1, "ImprovementSeq": 2, "cID": 1, "Class": None},
        {"TaxYear": "2024", "PropertyKey": 1, "ImprovementSeq": 1, "cID": 1, "Class": "R1"},
    ])
    assert {tuple(r) for r in code_catalog(py, imp).collect()} == {
        ("PropertyType", 0, "REAL", "R"), ("PropertyType", 0, "UTIL", "UTIL"),
        ("ImprovementClass", 2023, "R1", "R1"), ("ImprovementClass", 2023, "(Empty)", "(Empty)"),
        ("ImprovementClass", 2024, "R1", "R1")}


def test_profile_orphan_portfolio_and_reason_rules(spark):
    from rollwright.plans.appeals import appeal_reasons
    from rollwright.plans.audits import audit_code_profile, audit_orphans
    from rollwright.plans.owners import audit_ungrouped_homesteads, owner_portfolio_summary

    schema = spark.createDataFrame([], SCHEMAS["appraisal_account"]).schema

    def raw(cid, year, hs, dv):
        row = {"cID": cid, "PropertyKey": 1, "TaxYear": year, "GenHSExemption": hs, "DVExemptionCd": dv}
        return tuple(row.get(f.name) for f in schema.fields)

    profile_rows = [raw(1, "2023", " y", "  "), raw(1, "2023", " y", "  "), raw(2, "2023", " y", "01"),
                    raw(3, "bad", "N", None)]
    profile = {(r.column_name, r.value): (r.row_count, r.fires)
               for r in audit_code_profile(spark.createDataFrame(profile_rows, schema)).collect()}
    assert {k: v for k, v in profile.items() if k[0] == "GenHSExemption"} == {
        ("GenHSExemption", " y"): (2, True), ("GenHSExemption", "N"): (1, False)}
    assert {k: v for k, v in profile.items() if k[0] == "DVExemptionCd"} == {
        ("DVExemptionCd", "  "): (1, False), ("DVExemptionCd", "01"): (1, True), ("DVExemptionCd", None): (1, False)}
    assert profile[("Ov65Exemption", None)] == (3, False) and len(profile) == 5 + 13

    def acct(year, pk, owner, code, cid=1, **kw):
        return {"TaxYear": str(year), "PropertyKey": pk, "OwnerKey": owner, "cID": cid, "JurisdictionCd": code,
                "JurisdictionType": code, **kw}

    tj = table(spark, "taxing_jurisdiction", [{"AuditTaxYear": "2023", "JurisdictionCode": "C1 ", "cID": 1}])
    aa = table(spark, "appraisal_account", [
        acct(2023, 1, 10, " C1"), acct(2023, 2, 0, "C1"), acct(2023, 3, 30, "X"), acct(2023, 4, 0, "X"),
        acct(2022, 5, 50, "C1")])
    assert {(r.property_key, r.reason) for r in audit_orphans(aa, tj).collect()} == {
        (2, "no_owner"), (3, "no_unit"), (4, "no_unit_no_owner"), (5, "no_unit")}

    def hs(year, pk, owner):
        return acct(year, pk, owner, "01B", GenHSExemption="Y", GenHSExemptionPct=0.25)

    homes = table(spark, "appraisal_account", [hs(2022, 7, 70), hs(2023, 7, 70), hs(2023, 8, 80), hs(2023, 9, 80)])
    names = table(spark, "owner_version", [
        {"OwnerKey": 70, "cID": 1, "OwnerNameOne": "solo "}, {"OwnerKey": 80, "cID": 1, "OwnerNameOne": "PAIR"}])
    assert {tuple(r) for r in audit_ungrouped_homesteads(homes, names).collect()} == {
        (2022, 7, "SOLO"), (2023, 7, "SOLO")}

    portfolio_rows = table(spark, "appraisal_account", [
        acct(2023, 1, 10, "CAD", TotalMarketVal=100), acct(2023, 1, 10, "SCHL", TotalMarketVal=5),
        acct(2023, 2, 10, "CAD", TotalMarketVal=None), acct(2023, 3, 10, "CITY"), acct(2023, 4, 20, "SCHL")])
    owners_ov = table(spark, "owner_version", [
        {"OwnerKey": 10, "cID": 1, "OwnerNameOne": "OLD NAME"}, {"OwnerKey": 10, "cID": 2, "OwnerNameOne": " NEW NAME "}])
    got = {r.owner_key: (r.owner_name, r.property_count, r.unit_count, float(r.market_total))
           for r in owner_portfolio_summary(portfolio_rows, owners_ov).collect()}
    assert got == {10: ("NEW NAME", 3, 3, 100.0), 20: (None, 1, 1, 0.0)}

    protests = table(spark, "arb_protest", [
        {"TaxYear": "2023", "PropertyKey": 1, "ARB_CaseKey": 1, "DWNOTCVAL": 1, "DWOVERMKT": " y", "DWUNEQUAL": "N",
         "DWINCDESC": "Y"},
        {"TaxYear": "2023", "PropertyKey": 2, "ARB_CaseKey": 2, "DWNOTCVAL": 1, "DWOVERMKT": "T"}])
    assert {tuple(r) for r in appeal_reasons(protests).collect()} == {(1, "01"), (1, "11")}


def test_ledger_survives_absurd_years(spark):
    rows = [{"TaxYear": "2147483647", "PropertyKey": 9, "OwnerKey": 9, "cID": 1, "JurisdictionCd": "CAD",
             "GenHSExemption": "Y", "LocalGenHomesteadVal": 1, "StateGenHomesteadVal": 2,
             "GenHSExemptionBegDt": "20230505", "GenHomesteadExmEndDt": "0"}]
    got = {(r.year, r.calc_type, r.prorated) for r in exemption_ledger(table(spark, "appraisal_account", rows)).collect()}
    assert got == {(2147483647, "HS-Local", False), (2147483647, "HS-State", False)}


def test_link_key_rules(spark, tmp_path):
    import datetime as dt

    from rollwright.plans.links import deed_properties, event_links

    def key(*parts):
        return hashlib.md5("".join("-" if p is None else f"{len(str(p))}:{p}" for p in parts).encode()).hexdigest()

    sale = table(spark, "appraisal_sale", [
        {"PropertyKey": 1, "DWVOLUME": " 12", "RecordingPage": "34", "DWINSTNUM": "000", "DWSELLER1": "smith  john",
         "DWBUYER1": "DOE JANE", "DeedDate": "20230105", "SaleDate": "20230110"},
        {"PropertyKey": 2, "DWVOLUME": "12", "RecordingPage": "34 ", "DWINSTNUM": None, "DWSELLER1": "SMITH JOHN",
         "DWBUYER1": "doe jane", "DeedDate": "20230105", "SaleDate": "20230110"},
    ])
    deed = key("12", "34", None, "SMITH JOHN", "DOE JANE", "2023-01-05")
    assert {tuple(r) for r in deed_properties(sale, f"{tmp_path}/links").collect()} == {
        (deed, 1, dt.date(2023, 1, 10), 1), (deed, 2, dt.date(2023, 1, 10), 2)}

    protests = [
        {"TaxYear": "2023", "PropertyKey": 10, "ARB_CaseKey": 1, "DWNOTCVAL": 1, "DWPROTEST": "too high",
         "ArbDispositionDate": "20230601"},
        {"TaxYear": "bad", "PropertyKey": 20, "ARB_CaseKey": 2, "DWNOTCVAL": 1, "DWPROTEST": "no case row"},
    ]
    notes = spark.createDataFrame([(10, 7, 1, None)], "property_key bigint, notes_key bigint, note_seq int, event_date date")
    account = spark.createDataFrame([(5, 20, "SPLIT", dt.date(2023, 7, 1))], "event_id bigint, property_key bigint, event_code string, event_date date")
    links = {tuple(r) for r in event_links(table(spark, "arb_protest", protests), notes, account).collect()}
    assert links == {(key(1, "protest"), "appeal", 1, 10, "protest", dt.date(2023, 6, 1)), (key(10, 7, 1), "note", 7, 10, "note", None),
                     (key(5), "account", 5, 20, "SPLIT", dt.date(2023, 7, 1))}


def raw_schema(spark):
    return spark.createDataFrame([], SCHEMAS["arb_protest"]).schema


def raw_all(spark, rows):
    """All rows of a made-up protest table as read (no year filter)."""
    schema = raw_schema(spark)
    data = [tuple(Decimal(str(r[f.name])) if isinstance(f.dataType, DecimalType) and r.get(f.name) is not None
                  else r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
