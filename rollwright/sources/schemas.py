"""Declared schemas of the legacy export tables.

Every reader binds columns by these declarations instead of inferring them, so a
file with a drifted type fails loudly at the scan rather than deep inside a job.
``YEAR_COLUMNS`` names each table's text tax-year column (``None`` when the
table has no year).
"""

from __future__ import annotations

_MONEY = "DECIMAL(18,2)"
_FRAC = "DECIMAL(9,6)"
_QTY = "DECIMAL(18,3)"


def _exemption_group(flag: str, amounts: list[str], pct: str, begin: str, end: str) -> str:
    cols = [f"{flag} STRING"] + [f"{a} {_MONEY}" for a in amounts] + [f"{pct} {_FRAC}", f"{begin} STRING", f"{end} STRING"]
    return ", ".join(cols)


APPRAISAL_ACCOUNT = ", ".join([
    "TaxYear STRING, PropertyKey BIGINT, OwnerKey BIGINT, cID BIGINT, JurisdictionCd STRING, JurisdictionType STRING",
    "PropType STRING, PropUsage STRING, UndividedIntFrac STRING, AcctXref1 STRING, AppraiserId STRING, AppraisalDt STRING",
    f"TaxDeferralDt STRING, Acreage {_QTY}",
    ", ".join(f"{c} {_MONEY}" for c in [
        "TotalMarketVal", "TotalLandVal", "TotalImprovementVal", "HomesiteLandVal", "OtherLandVal", "UnqualAgTimberLandVal",
        "HomesiteImprovementVal", "OtherImprovementVal", "AgLandMarketVal", "AgLandProdVal", "TimberLandMarketVal",
        "TimberLandProdVal", "RestrictedUseTimberMarketVal", "RestrictedUseTimberProdVal", "ProductivityLossVal",
        "LimitedAppraisedVal", "HomesiteCapVal", "HomesiteCapLossVal", "TotalAppraisedVal", "HomesiteNewPersonalVal",
        "OtherNewPersonalVal"]),
    _exemption_group("GenHSExemption", ["LocalGenHomesteadVal", "StateGenHomesteadVal"], "GenHSExemptionPct",
                     "GenHSExemptionBegDt", "GenHomesteadExmEndDt"),
    _exemption_group("Ov65Exemption", ["LocalOver65Val", "StateOver65Val"], "Ov65ExemptionPct",
                     "Ov65ExemptionBegDt", "Over65ExmEndDt"),
    _exemption_group("Ov65SSExemption", ["LocalOver65SurvivingSpouseVal", "StateOver65SurvivingSpouseVal"],
                     "Ov65SSExemptionPct", "Ov65SSExemptionBegDt", "Over65SSDPExemptionEndDt"),
    _exemption_group("DPExemption", ["LocalDPVal", "StateDPVal"], "DPExemptionPct", "DPExemptionBegDt", "DPExemptionEndDt"),
    _exemption_group("DSSExemption", ["LocalDisabledSurvivingSpouseVal", "StateDisabledSurvivingSpouseVal"],
                     "DSSExemptionPct", "DSSExemptionBegDt", "DSSExmEndDt"),
    _exemption_group("DVExemptionCd", ["DVVal"], "DVExemptionPct", "DVExemptionBegDt", "DisabledVetExmEndDt"),
    _exemption_group("AbsExemption", ["AbsVal"], "AbsExemptionPct", "AbsExemptionBegDt", "AbsExmEndDt"),
    _exemption_group("FreeportExemption", ["FreeportVal"], "FreeportExemptionPct", "FreeportExemptionBegDt", "FreeportExmEndDt"),
    _exemption_group("GoodsInTranExemption", ["GoodsInTransitVal"], "GoodsInTranExemptionPct",
                     "GoodsInTranExemptionBegDt", "GoodsInTranExmEndDt"),
    _exemption_group("SolarWindExemption", ["SolarWindVal"], "SolarWindExemptionPct", "SolarWindExmBegDt", "SolarWindExmEndDt"),
    _exemption_group("HistExemption", ["HistVal"], "HistExemptionPct", "HistoricalExmBegDt", "HistoricalExmEndDt"),
    _exemption_group("FTZExemption", ["FTZVal"], "FTZExemptionPct", "FTZExmBegDt", "FTZEndDt"),
    _exemption_group("Min500Exemption", ["Min500Val"], "Min500ExemptionPct", "Min500ExmBegDt", "Min500EndDt"),
    _exemption_group("PollutionConExemption", ["PollutionControlVal"], "PollutionConExemptionPct",
                     "PollutionConExmBegDt", "PollutionControlExmEndDt"),
    _exemption_group("AbatementExemption", ["AbatementVal"], "AbatementExemptionPct", "AbatementBegDt", "AbatementEndDt"),
    f"TotalTaxableVal {_MONEY}, TotalTaxLevy {_MONEY}, Hb1200Val {_MONEY}, MiscVal {_MONEY}, FrozenTaxCeiling {_MONEY}",
    "FrozenTaxYear STRING, FrozenTaxStatus STRING, FrozenTaxTransferPct STRING",
    "SitusStNum STRING, SitusStName STRING, SitusCity STRING",
    "RenditionRcvdDt STRING, LateRendition STRING, Renditiont1 STRING, Renditiont1Dt STRING, Renditiont2 STRING, Renditiont2Dt STRING",
])

PROPERTY_YEAR = (
    f"AuditTaxYear STRING, PropertyKey BIGINT, PropertyType STRING, StateCd STRING, NotesKey BIGINT, "
    f"TotalAcresForPricing {_QTY}, ACCSTS STRING, LateRenditionPenaltyFlag STRING, AcctXRef STRING, "
    f"LegalDescription STRING, MapIdCode STRING"
)

OWNER_VERSION = (
    "OwnerKey BIGINT, cID BIGINT, OwnerNameOne STRING, ConfidentialOwner STRING, DeletedFlag STRING, BeginningTs STRING, "
    "Attention STRING, Address1 STRING, Address2 STRING, Address3 STRING, City STRING, State STRING, Country STRING, "
    "PostalCode STRING"
)

TAXING_JURISDICTION = (
    f"AuditTaxYear STRING, JurisdictionCode STRING, cID BIGINT, JurisdictionName STRING, JurisdictionType STRING, "
    f"PTDNo STRING, FrozenTaxCeilingFlag STRING, TotalTaxRate {_FRAC}, JurisdictionISRate {_FRAC}, MORate {_FRAC}, "
    f"LocalGenHSPctGrnt {_FRAC}, LocalGenHSValGrnt {_MONEY}, StateGenHSValGrnt {_MONEY}, LocalOV65ValGrnt {_MONEY}, "
    f"StateOV65ValGrnt {_MONEY}, LocalDPValGrnt {_MONEY}, StateDPValGrnt {_MONEY}"
)

EXEMPTION_QUALIFY = (
    f"AuditTaxYear STRING, PropertyKey BIGINT, JurisdictionCode STRING, ExemptionCode STRING, ExemptionClass STRING, "
    f"ExQualBeginDate STRING, ExQualEndDate STRING, ExemptionApplicationDate STRING, DeletedFlag STRING, "
    f"ExemptionQualifiedValue {_MONEY}, ExemptionQualifiedPercent {_FRAC}, cID BIGINT"
)

APPRAISAL_IMPROVEMENT = (
    f"TaxYear STRING, PropertyKey BIGINT, ImprovementSeq INT, cID BIGINT, PropUse STRING, Class STRING, YearBuilt INT, "
    f"ImprovementEffectiveAge INT, DWFACTOR {_FRAC}, EconDepreFact {_FRAC}, FunctDepreFact {_FRAC}, PhyDepreFact {_FRAC}, "
    f"HomesiteCalcVal {_MONEY}, OtherCalcVal {_MONEY}, HomesiteAdditives {_MONEY}, OtherAdditives {_MONEY}, "
    f"HomesiteExtra {_MONEY}, OtherExtra {_MONEY}, SquareFootage {_QTY}, NewConstructionVal {_MONEY}"
)

IMPROVEMENT_SEGMENT = (
    f"TaxYear STRING, PropertyKey BIGINT, ImprovementSeq INT, DWSEGSEQ INT, cID BIGINT, DWSTRCODE STRING, DWORIGIN STRING, "
    f"YearBuilt INT, DWFACTOR {_FRAC}, PhyDepreFact {_FRAC}, CalculatedValue {_MONEY}, MarketValue {_MONEY}, "
    f"CalculatedSize {_QTY}, OverrideSize {_QTY}"
)

DRAWING_FRAGMENT = (
    "AuditTaxYear STRING, PropertyKey BIGINT, ImprovementSeq INT, SegSeq INT, DRWSEQ INT, ImprovementDrawingString STRING"
)

APPRAISAL_LAND = (
    f"TaxYear STRING, PropertyKey BIGINT, DWLNDSEQ INT, cID BIGINT, PropUse STRING, MarketClass STRING, DWACLASS STRING, "
    f"DWHOMSITE STRING, DWRTIMBER STRING, DWMSOURCE STRING, DWMFACTOR {_FRAC}, DWMUNIT {_MONEY}, DWMCALC {_MONEY}, "
    f"DWMOVER {_MONEY}, MarketFlatValue {_MONEY}, DWACALC {_MONEY}, DWAFLAT {_MONEY}, LandSize {_QTY}"
)

APPRAISAL_SALE = (
    f"PropertyKey BIGINT, SaleDate STRING, DeedDate STRING, DWVOLUME STRING, RecordingPage STRING, DWINSTNUM STRING, "
    f"DWINSTYPE STRING, DWSELLER1 STRING, DWBUYER1 STRING, DWCONFSAL STRING, DWMULTACC STRING, DWPRICE {_MONEY}, "
    f"SalesSource STRING"
)

ARB_PROTEST = ", ".join([
    f"TaxYear STRING, PropertyKey BIGINT, ARB_CaseKey BIGINT, DWNOTCVAL {_MONEY}, DWOWNVAL {_MONEY}, DWDISCODE STRING",
    "DWAPRID STRING",
    ", ".join(f"{c} STRING" for c in [
        "DWOVERMKT", "DWUNEQUAL", "DWNOTINJ", "DWNONOTC", "DWOTHERR", "DWEXMDEN", "DWUSECHG", "DWUSEDEN", "DWINCOWN",
        "DWNOTINC", "DWINCDESC", "DWDISRSN1", "DWDISRSN2", "DWDISRSN3", "DWPROTEST", "DWNOTINJD", "DWNONOTCD", "DWOTHERRD"]),
    f"ScheduledDate STRING, ArbDispositionDate STRING, HearingStartTime INT, HearingEndTime INT, SelectedValue {_MONEY}",
])

ASSET_ATTRIBUTE = (
    f"AuditTaxYear STRING, PropertyKey BIGINT, PerPropSeq INT, ALPSEQ INT, SegmentCategory STRING, "
    f"AssetListKeyword STRING, NumericValue {_QTY}"
)

DEPRECIATION_STEP = (
    "AuditTaxYear STRING, CategoryCode STRING, DepreciationScheduleCode STRING, DSCLIF INT, DSCAGE INT, "
    "DepreciationFactor DECIMAL(12,6)"
)

# Three tables that hold several kinds of records; a kind fills only its own columns and the common ones.
PROPERTY_RECORD = (
    f"RecordKind STRING, TaxYear STRING, PropertyKey BIGINT, ImprovementSeq INT, cID BIGINT, "
    f"ImprovementAdditiveDescription STRING, ImprovementAdditiveValue {_MONEY}, ImprovementFeatureType STRING, "
    f"ImprovementFeatureCode STRING, ImprovementFeatureDesc STRING, LandCharType STRING, LandCharCode STRING, DWPERSEQ INT, "
    f"PersonalPropertyDescription STRING, ClientComptrollerCategoryCode STRING, DqBusinessType STRING, MarketValue {_MONEY}, "
    f"RenderedValue {_MONEY}, AccountEventSeq INT, AccountEventCode STRING, AccountEventOverrideDesc STRING, BeginningTs STRING, "
    f"UserCd STRING, FlagType STRING, FlagCode STRING, AgentKey BIGINT, ApplicationReceivedDate STRING, AgentEndDate STRING, "
    f"AgentReceivesInfoFromJurisdictions STRING, AgentReceivesInfoFromArb STRING, AgentReceivesInfoFromCad STRING, "
    f"AgentNegotiatesTaxMatters STRING, AgentReceivesConfidentialInfo STRING, AgentFilesNoticeOfProtest STRING, "
    f"OtherAgentRole STRING, ZoneCode STRING"
)

NOTE_RECORD = (
    "RecordKind STRING, NotesKey BIGINT, NoteSource STRING, NoteRemark STRING, NOTRM2 STRING, NoteSeq INT, Subject STRING, "
    "CreatedBy STRING, CreatedOn STRING, NDTSEQ INT, NoteText STRING"
)

CODE_RECORD = (
    f"RecordKind STRING, TaxYear STRING, NeighborhoodCode STRING, NeighborhoodDescription STRING, ModelType STRING, "
    f"ModelClass STRING, ModelKey BIGINT, UnitPrice {_MONEY}, CCD_Type STRING, CCD_Code STRING, CCD_Description STRING, "
    f"FlagCategoryType STRING, FlagCode STRING, FlagDescription STRING, ZoneCode STRING, ZoneDescription STRING, "
    f"JurisdictionCode STRING, BaseYear INT, BaseValue {_MONEY}, DWAGNKEY BIGINT, DWAGENT STRING, Address1 STRING, "
    f"Address2 STRING, City STRING, DWPOSTAL STRING"
)

SCHEMAS: dict[str, str] = {
    "appraisal_account": APPRAISAL_ACCOUNT,
    "property_year": PROPERTY_YEAR,
    "owner_version": OWNER_VERSION,
    "taxing_jurisdiction": TAXING_JURISDICTION,
    "exemption_qualify": EXEMPTION_QUALIFY,
    "appraisal_improvement": APPRAISAL_IMPROVEMENT,
    "improvement_segment": IMPROVEMENT_SEGMENT,
    "drawing_fragment": DRAWING_FRAGMENT,
    "appraisal_land": APPRAISAL_LAND,
    "appraisal_sale": APPRAISAL_SALE,
    "arb_protest": ARB_PROTEST,
    "asset_attribute": ASSET_ATTRIBUTE,
    "depreciation_step": DEPRECIATION_STEP,
    "property_record": PROPERTY_RECORD,
    "note_record": NOTE_RECORD,
    "code_record": CODE_RECORD,
}

YEAR_COLUMNS: dict[str, str | None] = {
    "appraisal_account": "TaxYear",
    "property_year": "AuditTaxYear",
    "owner_version": None,
    "taxing_jurisdiction": "AuditTaxYear",
    "exemption_qualify": "AuditTaxYear",
    "appraisal_improvement": "TaxYear",
    "improvement_segment": "TaxYear",
    "drawing_fragment": "AuditTaxYear",
    "appraisal_land": "TaxYear",
    "appraisal_sale": None,
    "arb_protest": "TaxYear",
    "asset_attribute": "AuditTaxYear",
    "depreciation_step": "AuditTaxYear",
    "property_record": "TaxYear",
    "note_record": None,
    "code_record": "TaxYear",
}

RECORD_TABLES = ("property_record", "note_record", "code_record")
# The tables that are landed and counted; jobs read the record tables from the export itself.
LEGACY_TABLES = tuple(name for name in SCHEMAS if name not in RECORD_TABLES)
