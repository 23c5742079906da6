"""Property-level jobs: the property master and everything keyed by year and property.

Most read the appraisal district's own account row (trimmed code ``CAD``, the
highest legacy version per year and property, see ``base.cad_rows``). That pick
is one keyed shuffle over only the columns each job needs; the small
``property_year`` export joins on the same key.
"""

from __future__ import annotations

from functools import reduce

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwright import rules
from rollwright.config import DEFAULT, RunConfig
from rollwright.functions import (blank_null, decode, first_letter_type, is_yes, normalise_text, packed_date, share_fraction,
                                  tri_flag, upper_trim)
from rollwright.operators import any_flag, first_per_group, latest_version, lookup_prior_year, ordered_list
from rollwright.plans.base import account_rows, accounts_of, cad_rows, latest_accounts, typed
from rollwright.sources.legacy import of_kind, read_legacy, scan_years

MONEY = "decimal(18,2)"
PCT = "decimal(12,6)"


def _key(df: DataFrame) -> list:
    return [F.col("year"), F.col("PropertyKey").alias("property_key")]


# --- property master ---------------------------------------------------------------------------------------

PROPERTY_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("property_type", "string"),
                   ("deferral_date", "date"), ("under_appeal", "boolean"), ("late_penalty", "boolean")]


def protest_status(py: DataFrame) -> DataFrame:
    """Per year and property: whether the account status marks it under protest."""
    return py.groupBy("year", "PropertyKey").agg(any_flag(upper_trim("ACCSTS") == F.lit("PROT")).alias("under_appeal"))


def properties(aa: DataFrame, py: DataFrame) -> DataFrame:
    """Property master per year: type, deferral, protest status and late-rendition penalty."""
    cad = cad_rows(aa, ["PropType", "PropUsage", "TaxDeferralDt", "LateRendition"])
    out = cad.join(protest_status(py), ["year", "PropertyKey"], "left").select(
        *_key(cad), first_letter_type("PropType", "PropUsage").alias("property_type"),
        packed_date("TaxDeferralDt").alias("deferral_date"),
        F.coalesce(F.col("under_appeal"), F.lit(False)).alias("under_appeal"),
        F.coalesce(upper_trim("LateRendition") != F.lit("N"), F.lit(True)).alias("late_penalty"))
    return typed(out, PROPERTY_SCHEMA)


def run_properties(spark: SparkSession, root: str) -> DataFrame:
    return properties(accounts_of(spark, root), scan_years(spark, root, "property_year"))


# --- accounts ------------------------------------------------------------------------------------------------

ACCOUNT_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("owner_key", "bigint"), ("owner_pct", PCT),
                  ("market_value", MONEY), ("appraised_value", MONEY), ("cap_value", MONEY),
                  ("allowed_increase", MONEY), ("max_value", MONEY)]


def account_source_rows(aa: DataFrame) -> DataFrame:
    """Per year, property and owner (owner known) the best jurisdiction row: CAD, else county, else any."""
    rows = account_rows(aa).filter(F.col("OwnerKey") != F.lit(0))
    unit_type = F.trim(F.col("JurisdictionType"))
    rank = (F.when((F.col("unit_code") == F.lit("CAD")) | (unit_type == F.lit("CAD")), F.lit(0))
            .when((F.col("unit_code") == F.lit("CNTY")) | (unit_type == F.lit("CNTY")), F.lit(1))
            .otherwise(F.lit(2)))
    rows = rows.select("year", "PropertyKey", "OwnerKey", "unit_code", "cID", "PropType", "UndividedIntFrac",
                       "TotalMarketVal", "ProductivityLossVal", "HomesiteCapVal", rank.alias("_pick"))
    return first_per_group(rows, ["year", "PropertyKey", "OwnerKey"], [F.col("_pick"), F.col("cID").desc()])


def property_accounts(aa: DataFrame) -> DataFrame:
    """One account per property, year and owner with share, values, cap and the allowed 10% increase."""
    joined = lookup_prior_year(account_source_rows(aa), ["PropertyKey", "OwnerKey"], "year",
                               {"HomesiteCapVal": "prior_cap", "unit_code": "prior_unit"})
    # The caps compare only between rows of the same unit.
    has_prior = F.col("prior_cap").isNotNull() & (F.col("prior_unit") == F.col("unit_code"))
    # A share written with a decimal comma ('1,000000') reads as a million and does not fit: null.
    pct = F.when(F.trim(F.col("PropType")).startswith("M"), F.lit(100)).otherwise(
        share_fraction("UndividedIntFrac") * F.lit(100)).try_cast(PCT)
    out = joined.select(
        *_key(joined), F.col("OwnerKey").alias("owner_key"), pct.alias("owner_pct"),
        F.col("TotalMarketVal").alias("market_value"),
        (F.col("TotalMarketVal") - F.col("ProductivityLossVal")).alias("appraised_value"),
        F.col("HomesiteCapVal").alias("cap_value"),
        F.when(has_prior, F.col("prior_cap") * F.lit(0.1).cast("decimal(3,2)")).otherwise(F.lit(0)).alias("allowed_increase"),
        F.when(has_prior, F.col("prior_cap") * F.lit(1.1).cast("decimal(3,2)")).otherwise(F.lit(0)).alias("max_value"))
    return typed(out, ACCOUNT_SCHEMA)


def run_property_accounts(spark: SparkSession, root: str) -> DataFrame:
    return property_accounts(accounts_of(spark, root))


PTU_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("unit_code", "string"), ("unit_type", "string")]


def property_taxing_units(aa: DataFrame) -> DataFrame:
    """Bridge of property, year and taxing unit; the unit type comes from the pair's latest row."""
    rows = account_rows(aa).select("year", "PropertyKey", "unit_code", "cID", "JurisdictionType")
    top = first_per_group(rows, ["year", "PropertyKey", "unit_code"], [F.col("cID").desc()])
    out = top.select(*_key(top), "unit_code", F.trim(F.col("JurisdictionType")).alias("unit_type"))
    return typed(out, PTU_SCHEMA)


def run_property_taxing_units(spark: SparkSession, root: str) -> DataFrame:
    return property_taxing_units(accounts_of(spark, root))


# --- values --------------------------------------------------------------------------------------------------

MARKET_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("land_value", MONEY), ("improvement_value", MONEY),
                 ("market_value", MONEY), ("productivity_loss", MONEY), ("appraised_value", MONEY),
                 ("new_business_value", MONEY), ("appraisal_date", "date")]


def market_values(aa: DataFrame) -> DataFrame:
    """Property-level values from the appraisal-district row; a positive limited value is the appraised value."""
    cad = cad_rows(aa, ["TotalLandVal", "TotalImprovementVal", "TotalMarketVal", "ProductivityLossVal",
                        "LimitedAppraisedVal", "TotalAppraisedVal", "HomesiteNewPersonalVal", "OtherNewPersonalVal",
                        "AppraisalDt"])
    c = F.col
    out = cad.select(
        *_key(cad), c("TotalLandVal").alias("land_value"), c("TotalImprovementVal").alias("improvement_value"),
        c("TotalMarketVal").alias("market_value"), c("ProductivityLossVal").alias("productivity_loss"),
        F.when(c("LimitedAppraisedVal") > 0, c("LimitedAppraisedVal")).otherwise(c("TotalAppraisedVal"))
        .alias("appraised_value"),
        (c("HomesiteNewPersonalVal") + c("OtherNewPersonalVal")).alias("new_business_value"),
        packed_date("AppraisalDt").alias("appraisal_date"))
    return typed(out, MARKET_SCHEMA)


def run_market_values(spark: SparkSession, root: str) -> DataFrame:
    return market_values(accounts_of(spark, root))


VALUATION_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("value_type", "string"), ("is_primary", "boolean"),
                    ("market_value", MONEY), ("land_value", MONEY), ("improvement_value", MONEY)]

# Valuation rows each property type receives: (value type, primary).
VALUATION_ROWS = {
    "R": (("cost-local", False), ("flat", True)),
    "MH": (("cost-local", False), ("flat", True)),
    "MN": (("flat", True),),
    "P": (("bpp", False),),
}


def valuations(aa: DataFrame) -> DataFrame:
    """Valuation rows by property type in one generator pass over the appraisal-district rows."""
    cad = cad_rows(aa, ["PropType", "PropUsage", "TotalMarketVal", "TotalLandVal", "TotalImprovementVal"])
    ptype = first_letter_type("PropType", "PropUsage")
    entries = []
    for t, rows in VALUATION_ROWS.items():
        for vtype, primary in rows:
            entries.append(F.struct((ptype == F.lit(t)).alias("keep"), F.lit(vtype).alias("value_type"),
                                    F.lit(primary).alias("is_primary")))
    out = cad.select(*_key(cad), F.col("TotalMarketVal").alias("market_value"), F.col("TotalLandVal").alias("land_value"),
                     F.col("TotalImprovementVal").alias("improvement_value"),
                     F.inline(F.filter(F.array(*entries), lambda s: F.coalesce(s["keep"], F.lit(False)))))
    return typed(out, VALUATION_SCHEMA)


def run_valuations(spark: SparkSession, root: str) -> DataFrame:
    return valuations(accounts_of(spark, root))


PRIOR_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("market_value", MONEY), ("prior_value", MONEY),
                ("change", MONEY)]


def prior_year_values(aa: DataFrame) -> DataFrame:
    """Market value beside the value of exactly the year before (a gap is not bridged)."""
    cad = cad_rows(aa, ["TotalMarketVal"]).select("year", "PropertyKey", "TotalMarketVal")
    joined = lookup_prior_year(cad, ["PropertyKey"], "year", {"TotalMarketVal": "prior_value"})
    out = joined.select(*_key(joined), F.col("TotalMarketVal").alias("market_value"), "prior_value",
                        (F.col("TotalMarketVal") - F.col("prior_value")).alias("change"))
    return typed(out, PRIOR_SCHEMA)


def run_prior_year_values(spark: SparkSession, root: str) -> DataFrame:
    return prior_year_values(accounts_of(spark, root))


CHURN_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("owner_key", "bigint"), ("status", "string")]


def account_churn(aa: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Accounts (property and owner) present in only one of two consecutive years, within the window.

    Each account-year is emitted for its own year ("is here") and the next
    ("was here"); one aggregation per (year, property, owner) then tells added
    from dropped, with one scan, map-side partial aggregation and no join.
    """
    mark = lambda year, here: F.struct(year.alias("year"), F.lit(here).alias("_is"), F.lit(not here).alias("_was"))
    marks = aa.select("PropertyKey", "OwnerKey", F.inline(F.array(
        mark(F.col("year"), True), mark(F.try_add(F.col("year"), F.lit(1)), False))))
    marks = marks.filter(F.col("year").between(cfg.first_year, cfg.last_year))
    per = marks.groupBy("year", "PropertyKey", "OwnerKey").agg(F.bool_or("_is").alias("_is"),
                                                               F.bool_or("_was").alias("_was"))
    out = per.filter(F.col("_is") != F.col("_was")).select(
        *_key(per), F.col("OwnerKey").alias("owner_key"),
        F.when(F.col("_is"), F.lit("added")).otherwise(F.lit("dropped")).alias("status"))
    return typed(out, CHURN_SCHEMA)


def run_account_churn(spark: SparkSession, root: str) -> DataFrame:
    return account_churn(accounts_of(spark, root, DEFAULT.first_year - 1, DEFAULT.last_year))


# --- descriptive attributes ----------------------------------------------------------------------------------

APPRAISER_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("appraiser_id", "string"), ("review_date", "date")]


def property_appraisers(aa: DataFrame) -> DataFrame:
    cad = cad_rows(aa, ["AppraiserId", "AppraisalDt"])
    out = cad.select(*_key(cad), blank_null("AppraiserId").alias("appraiser_id"),
                     packed_date("AppraisalDt").alias("review_date"))
    return typed(out, APPRAISER_SCHEMA)


def run_property_appraisers(spark: SparkSession, root: str) -> DataFrame:
    return property_appraisers(accounts_of(spark, root))


IDENT_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("map_id", "string"), ("account_ref", "string")]


def property_identifiers(py: DataFrame) -> DataFrame:
    """Map ID and account cross-reference per property and year (the largest when a year repeats)."""
    out = py.groupBy("year", "PropertyKey").agg(F.max(blank_null("MapIdCode")).alias("map_id"),
                                                F.max(blank_null("AcctXRef")).alias("account_ref"))
    return typed(out.select(*_key(out), "map_id", "account_ref"), IDENT_SCHEMA)


def run_property_identifiers(spark: SparkSession, root: str) -> DataFrame:
    return property_identifiers(scan_years(spark, root, "property_year"))


PROFILE_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("state_code", "string"), ("school_unit", "string"),
                  ("city_unit", "string"), ("state_codes", "string")]

BUSINESS_PROPERTY_TYPES = ("PERS", "INDS")


def property_profiles(py: DataFrame, aa: DataFrame) -> DataFrame:
    """State code, school and city unit per property-year; business properties list all their state codes."""
    state = F.upper(blank_null("StateCd"))
    prof = py.groupBy("year", "PropertyKey").agg(
        F.max(state).alias("state_code"), ordered_list(state, ", ").alias("all_codes"),
        F.max(upper_trim("PropertyType")).alias("ptype"))
    utype = F.trim(F.col("JurisdictionType"))
    units = account_rows(aa).groupBy("year", "PropertyKey").agg(
        F.min(F.when(utype == F.lit("SCHL"), F.col("unit_code"))).alias("school_unit"),
        F.min(F.when(utype == F.lit("CITY"), F.col("unit_code"))).alias("city_unit"))
    joined = prof.join(units, ["year", "PropertyKey"], "left")
    out = joined.select(
        *_key(joined), "state_code", "school_unit", "city_unit",
        F.when(F.col("ptype").isin(*BUSINESS_PROPERTY_TYPES), F.col("all_codes")).otherwise(F.col("state_code"))
        .alias("state_codes"))
    return typed(out, PROFILE_SCHEMA)


def run_property_profiles(spark: SparkSession, root: str) -> DataFrame:
    return property_profiles(scan_years(spark, root, "property_year"), accounts_of(spark, root))


SITUS_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("street_number", "string"), ("street_name", "string"),
                ("city", "string"), ("is_primary", "boolean")]


def situs_addresses(aa: DataFrame) -> DataFrame:
    """Distinct trimmed street addresses per property-year; the smallest by name, number, city is primary."""
    parts = aa.select("year", "PropertyKey", blank_null("SitusStNum").alias("street_number"),
                      blank_null("SitusStName").alias("street_name"), blank_null("SitusCity").alias("city")).distinct()
    w = Window.partitionBy("year", "PropertyKey").orderBy(
        F.col("street_name").asc_nulls_first(), F.col("street_number").asc_nulls_first(), F.col("city").asc_nulls_first())
    out = parts.withColumn("is_primary", F.row_number().over(w) == F.lit(1))
    return typed(out.select(*_key(out), "street_number", "street_name", "city", "is_primary"), SITUS_SCHEMA)


def run_situs_addresses(spark: SparkSession, root: str) -> DataFrame:
    return situs_addresses(accounts_of(spark, root))


# --- business renditions -------------------------------------------------------------------------------------

RENDITION_COLUMNS = ["PropType", "RenditionRcvdDt", "LateRendition", "Renditiont1", "Renditiont1Dt", "Renditiont2",
                     "Renditiont2Dt"]


def business_cad_rows(aa: DataFrame) -> DataFrame:
    """Latest appraisal-district row of business (P or I type) properties."""
    cad = cad_rows(aa, RENDITION_COLUMNS)
    first = F.substring(F.trim(F.col("PropType")), 1, 1)
    return cad.filter(first.isin("P", "I"))


FILING_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("received_date", "date"), ("late", "boolean"),
                 ("extension_date", "date")]


def rendition_filings(aa: DataFrame) -> DataFrame:
    """One rendition filing per business property-year with a received date; the 45-day extension wins."""
    rows = business_cad_rows(aa)
    t1, t2 = upper_trim("Renditiont1"), upper_trim("Renditiont2")
    ext = (F.when(t2 == F.lit("Y"), packed_date("Renditiont2Dt"))
           .when((t1 == F.lit("Y")) & (t2 == F.lit("N")), packed_date("Renditiont1Dt")))
    out = rows.select(*_key(rows), packed_date("RenditionRcvdDt").alias("received_date"),
                      tri_flag("LateRendition").alias("late"), ext.alias("extension_date"))
    return typed(out.filter(F.col("received_date").isNotNull()), FILING_SCHEMA)


def run_rendition_filings(spark: SparkSession, root: str) -> DataFrame:
    return rendition_filings(accounts_of(spark, root))


EXTENSION_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("days", "int"), ("requested", "boolean"),
                    ("request_date", "date")]


def rendition_extensions(aa: DataFrame) -> DataFrame:
    """30-day and 45-day extension requests per business property-year."""
    rows = business_cad_rows(aa)
    reqs = F.array(
        F.struct(F.lit(30).alias("days"), tri_flag("Renditiont1").alias("requested"),
                 packed_date("Renditiont1Dt").alias("request_date")),
        F.struct(F.lit(45).alias("days"), tri_flag("Renditiont2").alias("requested"),
                 packed_date("Renditiont2Dt").alias("request_date")))
    out = rows.select(*_key(rows), F.inline(reqs))
    out = out.filter(F.col("requested").isNotNull() | F.col("request_date").isNotNull())
    return typed(out, EXTENSION_SCHEMA)


def run_rendition_extensions(spark: SparkSession, root: str) -> DataFrame:
    return rendition_extensions(accounts_of(spark, root))


# --- code catalogue ------------------------------------------------------------------------------------------

CATALOG_SCHEMA = [("kind", "string"), ("year", "int"), ("name", "string"), ("code", "string")]
EMPTY_CLASS = "(Empty)"


def code_catalog(py: DataFrame, imp: DataFrame) -> DataFrame:
    """Codes found in the data: property types (year 0) and building classes per year."""
    ptype = upper_trim("PropertyType")
    types = (py.select(ptype.alias("name")).filter(F.col("name") != F.lit("")).distinct()
             .select(F.lit("PropertyType").alias("kind"), F.lit(0).alias("year"), "name",
                     decode(F.col("name"), rules.CATALOG_PROPERTY_TYPES, F.col("name")).alias("code")))
    cls = F.coalesce(F.upper(blank_null("Class")), F.lit(EMPTY_CLASS))
    classes = (imp.select("year", cls.alias("name")).distinct()
               .select(F.lit("ImprovementClass").alias("kind"), "year", "name", F.col("name").alias("code")))
    return typed(types.unionByName(classes), CATALOG_SCHEMA)


def run_code_catalog(spark: SparkSession, root: str) -> DataFrame:
    return code_catalog(scan_years(spark, root, "property_year"), scan_years(spark, root, "appraisal_improvement"))


CHARACTERISTIC_SCHEMA = [("year", "int"), ("property_key", "bigint"), ("business_code", "string"), ("utility_code", "string"),
                         ("zoning_code", "string"), ("late_filing", "boolean")]


def property_characteristics(py: DataFrame, aa: DataFrame, records: DataFrame) -> DataFrame:
    """Per property-year: the largest business, utility and zoning code, and any late-filing flag.

    Business segments count with their latest version. All sources are brought to one shape
    and aggregated together, so nothing is joined.
    """
    code = lambda column, kind=None: F.when(F.lit(True) if kind is None else upper_trim(kind[0]) == kind[1], F.upper(blank_null(column)))
    segments = latest_version(of_kind(records, "personal_segment"), ["year", "PropertyKey", "DWPERSEQ"])
    parts = [segments.select(*_key(segments), code("DqBusinessType").alias("business_code")),
             of_kind(records, "improvement_feature").select(*_key(records), code(
                 "ImprovementFeatureCode", ("ImprovementFeatureType", "UTIL")).alias("utility_code")),
             of_kind(records, "land_characteristic").select(*_key(records), code("LandCharCode", ("LandCharType", "ZONE")).alias("zoning_code")),
             py.select(*_key(py), is_yes("LateRenditionPenaltyFlag").alias("late_filing")),
             aa.select(*_key(aa), is_yes("LateRendition").alias("late_filing"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    out = rows.groupBy("year", "property_key").agg(
        *[F.max(c).alias(c) for c in ("business_code", "utility_code", "zoning_code")], any_flag(F.col("late_filing")).alias("late_filing"))
    return typed(out, CHARACTERISTIC_SCHEMA)


def run_property_characteristics(spark: SparkSession, root: str) -> DataFrame:
    return property_characteristics(scan_years(spark, root, "property_year"), accounts_of(spark, root), scan_years(spark, root, "property_record"))


DERIVED_CODE_SCHEMA = [("kind", "string"), ("year", "int"), ("code", "string")]


def derived_codes(sale: DataFrame, arb: DataFrame, seg: DataFrame, eq: DataFrame, buildings: DataFrame) -> DataFrame:
    """Codes the converted data uses and a code table must hold.

    Deed instrument types, appeal decisions and reasons, building classes and
    segment types (year 0), and the undetermined veteran code for each year in
    which a legacy veteran code converts to it.
    """
    def codes(df: DataFrame, **kinds: Sequence[Column]) -> DataFrame:
        """The codes of each kind that a row uses, in one pass over the table."""
        entries = [F.struct(F.lit(kind).alias("kind"), F.lit(0).alias("year"), c.alias("code")) for kind, used in kinds.items() for c in used]
        return df.select(F.inline(F.array(*entries)))

    veterans = eq.filter(upper_trim("ExemptionCode").isin(*rules.UNDETERMINED_VETERAN_CODES)).select(
        F.lit("ExemptionCode").alias("kind"), "year", F.lit(rules.UNDETERMINED_VETERAN).alias("code"))
    out = (codes(sale, DeedType=[normalise_text("DWINSTYPE")])
           .unionByName(codes(arb, AppealDecision=[F.upper(blank_null("DWDISCODE"))],
                              AppealReason=[F.when(is_yes(flag), F.lit(reason)) for reason, flag in rules.APPEAL_REASONS]))
           .unionByName(codes(seg, SegmentType=[F.upper(blank_null("DWSTRCODE"))]))
           .unionByName(codes(buildings, BuildingClass=[F.upper(blank_null("Class"))])).unionByName(veterans))
    return typed(out.filter(F.col("code").isNotNull()).distinct(), DERIVED_CODE_SCHEMA)


def run_derived_codes(spark: SparkSession, root: str) -> DataFrame:
    return derived_codes(read_legacy(spark, root, "appraisal_sale"), read_legacy(spark, root, "arb_protest"),
                         read_legacy(spark, root, "improvement_segment"), scan_years(spark, root, "exemption_qualify"),
                         read_legacy(spark, root, "appraisal_improvement"))
