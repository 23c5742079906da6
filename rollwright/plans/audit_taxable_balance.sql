-- Latest account rows whose net appraised value minus exemptions, floored at 0, differs from the taxable value.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), parsed AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, trim(JurisdictionCd) AS unit, * FROM acct
), src AS (
    SELECT * FROM parsed WHERE yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY yr, PropertyKey, OwnerKey, unit ORDER BY cID DESC) = 1
), t AS (
    SELECT *, CAST(CASE WHEN coalesce(upper(trim(GenHSExemption)) = 'Y', false) THEN coalesce(LocalGenHomesteadVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(GenHSExemption)) = 'Y', false) THEN coalesce(StateGenHomesteadVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(Ov65Exemption)) = 'Y', false) THEN coalesce(LocalOver65Val, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(Ov65Exemption)) = 'Y', false) THEN coalesce(StateOver65Val, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(Ov65SSExemption)) = 'Y', false) THEN coalesce(LocalOver65SurvivingSpouseVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(Ov65SSExemption)) = 'Y', false) THEN coalesce(StateOver65SurvivingSpouseVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(DPExemption)) = 'Y', false) THEN coalesce(LocalDPVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(DPExemption)) = 'Y', false) THEN coalesce(StateDPVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(DSSExemption)) = 'Y', false) THEN coalesce(LocalDisabledSurvivingSpouseVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(DSSExemption)) = 'Y', false) THEN coalesce(StateDisabledSurvivingSpouseVal, 0) ELSE 0 END
           + CASE WHEN coalesce(trim(DVExemptionCd) <> '', false) THEN coalesce(DVVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(AbsExemption)) = 'Y', false) THEN coalesce(AbsVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(FreeportExemption)) = 'Y', false) THEN coalesce(FreeportVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(GoodsInTranExemption)) = 'Y', false) THEN coalesce(GoodsInTransitVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(SolarWindExemption)) = 'Y', false) THEN coalesce(SolarWindVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(HistExemption)) = 'Y', false) THEN coalesce(HistVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(FTZExemption)) = 'Y', false) THEN coalesce(FTZVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(Min500Exemption)) = 'Y', false) THEN coalesce(Min500Val, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(PollutionConExemption)) = 'Y', false) THEN coalesce(PollutionControlVal, 0) ELSE 0 END
           + CASE WHEN coalesce(upper(trim(AbatementExemption)) = 'Y', false) THEN coalesce(AbatementVal, 0) ELSE 0 END AS DECIMAL(18,2)) AS ex_total
    FROM src
), e AS (
    SELECT *, CASE WHEN TotalAppraisedVal - ex_total IS NOT NULL THEN greatest(TotalAppraisedVal - ex_total, 0) END AS expected FROM t
)
SELECT yr AS year, PropertyKey AS property_key, OwnerKey AS owner_key, unit AS unit_code,
       CAST(TotalMarketVal AS DECIMAL(18,2)) AS market_value, CAST(TotalAppraisedVal AS DECIMAL(18,2)) AS net_appraised,
       ex_total AS exemption_total, CAST(TotalTaxableVal AS DECIMAL(18,2)) AS taxable_value,
       CAST(TotalTaxableVal - expected AS DECIMAL(18,2)) AS difference
FROM e WHERE NOT coalesce(expected = TotalTaxableVal, false)
