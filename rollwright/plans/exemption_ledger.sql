-- Ledger rows: one UNION ALL branch per exemption column group (split groups give a local and a state branch).
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), parsed AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, trim(JurisdictionCd) AS unit, *
    FROM acct
), src AS (
    SELECT * FROM parsed
    WHERE yr IS NOT NULL
    QUALIFY cID = max(cID) OVER (PARTITION BY yr, PropertyKey, OwnerKey, unit)
), groups AS (
    SELECT yr, PropertyKey, OwnerKey, unit, 'HS' AS code, 'Local' AS part, GenHSExemption AS flag, LocalGenHomesteadVal AS amt, GenHSExemptionPct AS pct, GenHSExemptionBegDt AS b, GenHomesteadExmEndDt AS e FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'HS', 'State', GenHSExemption, StateGenHomesteadVal, GenHSExemptionPct, GenHSExemptionBegDt, GenHomesteadExmEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'OV65', 'Local', Ov65Exemption, LocalOver65Val, Ov65ExemptionPct, Ov65ExemptionBegDt, Over65ExmEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'OV65', 'State', Ov65Exemption, StateOver65Val, Ov65ExemptionPct, Ov65ExemptionBegDt, Over65ExmEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'OV65S', 'Local', Ov65SSExemption, LocalOver65SurvivingSpouseVal, Ov65SSExemptionPct, Ov65SSExemptionBegDt, Over65SSDPExemptionEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'OV65S', 'State', Ov65SSExemption, StateOver65SurvivingSpouseVal, Ov65SSExemptionPct, Ov65SSExemptionBegDt, Over65SSDPExemptionEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'DP', 'Local', DPExemption, LocalDPVal, DPExemptionPct, DPExemptionBegDt, DPExemptionEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'DP', 'State', DPExemption, StateDPVal, DPExemptionPct, DPExemptionBegDt, DPExemptionEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'DPS', 'Local', DSSExemption, LocalDisabledSurvivingSpouseVal, DSSExemptionPct, DSSExemptionBegDt, DSSExmEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'DPS', 'State', DSSExemption, StateDisabledSurvivingSpouseVal, DSSExemptionPct, DSSExemptionBegDt, DSSExmEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit,
        CASE trim(DVExemptionCd)
            WHEN '01' THEN 'DV1' WHEN '03' THEN 'DV2' WHEN '05' THEN 'DV3' WHEN '07' THEN 'DV4'
            WHEN '21' THEN 'DV1S' WHEN '23' THEN 'DV2S' WHEN '25' THEN 'DV3S' WHEN '27' THEN 'DV4S'
            WHEN 'HS' THEN 'DVHS' WHEN 'XHDV' THEN 'DVHS' WHEN '41' THEN 'DVHSS' WHEN '42' THEN 'DVHSS'
            WHEN '00' THEN 'DV-UD' WHEN '11' THEN 'DV-UD' WHEN '12' THEN 'DV-UD' WHEN '13' THEN 'DV-UD'
            WHEN '31' THEN 'DV-UD' WHEN '32' THEN 'DV-UD' WHEN '33' THEN 'DV-UD'
            ELSE trim(DVExemptionCd) END,
        NULL, CASE WHEN trim(DVExemptionCd) <> '' THEN 'Y' END, DVVal, DVExemptionPct, DVExemptionBegDt, DisabledVetExmEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'EX', NULL, AbsExemption, AbsVal, AbsExemptionPct, AbsExemptionBegDt, AbsExmEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'FR', NULL, FreeportExemption, FreeportVal, FreeportExemptionPct, FreeportExemptionBegDt, FreeportExmEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'GIT', NULL, GoodsInTranExemption, GoodsInTransitVal, GoodsInTranExemptionPct, GoodsInTranExemptionBegDt, GoodsInTranExmEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'SO', NULL, SolarWindExemption, SolarWindVal, SolarWindExemptionPct, SolarWindExmBegDt, SolarWindExmEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'HT', NULL, HistExemption, HistVal, HistExemptionPct, HistoricalExmBegDt, HistoricalExmEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'FTZ', NULL, FTZExemption, FTZVal, FTZExemptionPct, FTZExmBegDt, FTZEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'EX366', NULL, Min500Exemption, Min500Val, Min500ExemptionPct, Min500ExmBegDt, Min500EndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'PC', NULL, PollutionConExemption, PollutionControlVal, PollutionConExemptionPct, PollutionConExmBegDt, PollutionControlExmEndDt FROM src
    UNION ALL SELECT yr, PropertyKey, OwnerKey, unit, 'AB', NULL, AbatementExemption, AbatementVal, AbatementExemptionPct, AbatementBegDt, AbatementEndDt FROM src
), fired AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(b), '[0-9]{8}') THEN TRY_CAST(try_strptime(trim(b), '%Y%m%d') AS DATE) END AS bd
    FROM groups
    WHERE upper(trim(flag)) = 'Y'
), flagged AS (
    SELECT *,
        coalesce(year(bd) = yr AND bd <> make_date(yr, 1, 1), false) OR coalesce(e <> '0', false) AS prorated
    FROM fired
)
SELECT DISTINCT
    yr AS year, PropertyKey AS property_key, OwnerKey AS owner_key, unit AS unit_code,
    code AS exemption_code,
    CASE WHEN prorated THEN code || '-Prorated' WHEN part IS NOT NULL THEN code || '-' || part ELSE code END AS calc_type,
    CAST(amt AS DECIMAL(18,2)) AS amount,
    CAST(coalesce(pct, 1) * 100 AS DECIMAL(12,6)) AS allocation_factor,
    prorated
FROM flagged
