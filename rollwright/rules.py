"""Business rules stated as data: code maps and exemption column groups.

The values below must equal the legacy system's codes for results to match, so
they are written out plainly, in the order the legacy data documents them.
"""

from __future__ import annotations

from dataclasses import dataclass

# Legacy property-type catalogue text to target property type; others unchanged.
CATALOG_PROPERTY_TYPES = {"REAL": "R", "MINR": "MN", "PERS": "P", "INDS": "P"}

# Taxing-unit type code to display name; any other type has no name.
UNIT_TYPE_NAMES = {
    "CITY": "City",
    "SCHL": "School",
    "CNTY": "County",
    "ESD": "Emergency Services",
    "WATR": "Water",
    "JRCL": "Junior College",
    "MUD": "Municipal Utility",
    "CAD": "Appraisal District",
}

# Legacy exemption qualification code to target exemption code; unlisted codes are dropped.
QUALIFICATION_CODES = {
    "XGHS": "HS", "XO65": "OV65", "XSPO": "OV65S", "XDIS": "DP", "XDSP": "DPS", "XHSF": "FRSS",
    "DV01": "DV1", "DV03": "DV2", "DV05": "DV3", "DV07": "DV4",
    "DV21": "DV1S", "DV23": "DV2S", "DV25": "DV3S", "DV27": "DV4S",
    "DV00": "DV-UD", "DV11": "DV-UD", "DV31": "DV-UD",
    "XHDD": "DVHS", "XHDV": "DVHS",
    "DV41": "DVHSS", "DV42": "DVHSS", "XHSD": "DVHSS", "XHSV": "DVHSS",
    "ABAT": "AB", "FRPT": "FR", "FTZN": "FTZ", "GINT": "GIT", "HIST": "HT", "M500": "EX366", "POLL": "PC",
    "SOLR": "SO", "ABSO": "EX-XV",
}
# The dummy qualification class and the class it becomes.
DUMMY_CLASS = "XXXXXX"
DUMMY_CLASS_NAME = "Placeholder"

# Legacy qualification codes that map to the undetermined veteran code and so need review.
UNDETERMINED_VETERAN_CODES = ("DV00", "DV11", "DV31")
UNDETERMINED_VETERAN = "DV-UD"

# Veteran exemption code on an account row to the target code; others unchanged.
VETERAN_CODES = {
    "01": "DV1", "03": "DV2", "05": "DV3", "07": "DV4",
    "21": "DV1S", "23": "DV2S", "25": "DV3S", "27": "DV4S",
    "HS": "DVHS", "XHDV": "DVHS",
    "41": "DVHSS", "42": "DVHSS",
    "00": "DV-UD", "11": "DV-UD", "12": "DV-UD", "13": "DV-UD", "31": "DV-UD", "32": "DV-UD", "33": "DV-UD",
}

# Priority of veteran ledger codes when one taxable row holds several; other DV codes follow by code descending.
VETERAN_PRIORITY = ("DV-UD", "DVHS", "DVHSS")

# Over-65 and disability codes a tax ceiling can attach to, in priority order.
CEILING_PRIORITY = ("OV65", "OV65S", "DP", "DPS")
CEILING_QUALIFICATIONS = {"XO65": "OV65", "XSPO": "OV65S", "XDIS": "DP", "XDSP": "DPS"}


@dataclass(frozen=True)
class ExemptionGroup:
    """One exemption column group of an account row."""

    code: str
    flag: str
    amounts: tuple[str, ...]  # (local, state) for split groups, (amount,) otherwise
    pct: str
    begin: str
    end: str

    @property
    def split(self) -> bool:
        return len(self.amounts) == 2


# The fifteen exemption column groups of an account row, in ledger order.
# The veteran group fires on a non-blank code instead of a flag; its code comes from VETERAN_CODES.
EXEMPTION_GROUPS = (
    ExemptionGroup("HS", "GenHSExemption", ("LocalGenHomesteadVal", "StateGenHomesteadVal"), "GenHSExemptionPct",
                   "GenHSExemptionBegDt", "GenHomesteadExmEndDt"),
    ExemptionGroup("OV65", "Ov65Exemption", ("LocalOver65Val", "StateOver65Val"), "Ov65ExemptionPct",
                   "Ov65ExemptionBegDt", "Over65ExmEndDt"),
    ExemptionGroup("OV65S", "Ov65SSExemption", ("LocalOver65SurvivingSpouseVal", "StateOver65SurvivingSpouseVal"),
                   "Ov65SSExemptionPct", "Ov65SSExemptionBegDt", "Over65SSDPExemptionEndDt"),
    ExemptionGroup("DP", "DPExemption", ("LocalDPVal", "StateDPVal"), "DPExemptionPct", "DPExemptionBegDt",
                   "DPExemptionEndDt"),
    ExemptionGroup("DPS", "DSSExemption", ("LocalDisabledSurvivingSpouseVal", "StateDisabledSurvivingSpouseVal"),
                   "DSSExemptionPct", "DSSExemptionBegDt", "DSSExmEndDt"),
    ExemptionGroup("DV", "DVExemptionCd", ("DVVal",), "DVExemptionPct", "DVExemptionBegDt", "DisabledVetExmEndDt"),
    ExemptionGroup("EX", "AbsExemption", ("AbsVal",), "AbsExemptionPct", "AbsExemptionBegDt", "AbsExmEndDt"),
    ExemptionGroup("FR", "FreeportExemption", ("FreeportVal",), "FreeportExemptionPct", "FreeportExemptionBegDt",
                   "FreeportExmEndDt"),
    ExemptionGroup("GIT", "GoodsInTranExemption", ("GoodsInTransitVal",), "GoodsInTranExemptionPct",
                   "GoodsInTranExemptionBegDt", "GoodsInTranExmEndDt"),
    ExemptionGroup("SO", "SolarWindExemption", ("SolarWindVal",), "SolarWindExemptionPct", "SolarWindExmBegDt",
                   "SolarWindExmEndDt"),
    ExemptionGroup("HT", "HistExemption", ("HistVal",), "HistExemptionPct", "HistoricalExmBegDt", "HistoricalExmEndDt"),
    ExemptionGroup("FTZ", "FTZExemption", ("FTZVal",), "FTZExemptionPct", "FTZExmBegDt", "FTZEndDt"),
    ExemptionGroup("EX366", "Min500Exemption", ("Min500Val",), "Min500ExemptionPct", "Min500ExmBegDt", "Min500EndDt"),
    ExemptionGroup("PC", "PollutionConExemption", ("PollutionControlVal",), "PollutionConExemptionPct",
                   "PollutionConExmBegDt", "PollutionControlExmEndDt"),
    ExemptionGroup("AB", "AbatementExemption", ("AbatementVal",), "AbatementExemptionPct", "AbatementBegDt",
                   "AbatementEndDt"),
)
VETERAN_FLAG = "DVExemptionCd"

# Exemption amounts on account rows that the ledger never converts.
UNCONVERTED_AMOUNTS = ("Hb1200Val", "MiscVal")

# Qualification codes and account flag groups compared by the exemption mismatch audit.
MISMATCH_QUALIFICATION_CODES = {
    "XGHS": "HS", "XO65": "OV65", "XSPO": "OV65S", "XDIS": "DP", "XDSP": "DPS", "ABAT": "AB", "FRPT": "FR",
    "HIST": "HT", "M500": "EX366", "POLL": "PC", "SOLR": "SO",
}
MISMATCH_LEDGER_CODES = ("HS", "OV65", "OV65S", "DP", "DPS", "AB", "FR", "HT", "EX366", "PC", "SO")

# Appeal reason codes and the protest flag column each one reads, in order.
APPEAL_REASONS = (
    ("01", "DWOVERMKT"), ("02", "DWUNEQUAL"), ("03", "DWNOTINJ"), ("04", "DWNONOTC"), ("05", "DWOTHERR"),
    ("06", "DWEXMDEN"), ("07", "DWUSECHG"), ("08", "DWUSEDEN"), ("09", "DWINCOWN"), ("10", "DWNOTINC"),
    ("11", "DWINCDESC"),
)

# Appeal comment kinds and their text columns; the disposition joins three reason columns.
APPEAL_EVENT_TEXTS = (
    ("disposition", ("DWDISRSN1", "DWDISRSN2", "DWDISRSN3")),
    ("protest", ("DWPROTEST",)),
    ("not_injured", ("DWNOTINJD",)),
    ("no_notice", ("DWNONOTCD",)),
    ("other", ("DWOTHERRD",)),
)
EVENT_TEXT_WIDTH = 500

# Business asset attribute keywords and the attribute each one fills.
ASSET_KEYWORDS = {
    "HISTCOST": "hist_cost",
    "UNITCOST": "unit_cost", "UNITPRICE": "unit_cost",
    "YEARACQ": "year_acquired",
    "QUANTITY": "quantity", "QTY": "quantity", "UNITS": "quantity",
}
DEPRECIATION_SCHEDULE = "B"
