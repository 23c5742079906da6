-- Year, property and code present in only one of the qualifications and the account exemption flags.
WITH q AS (
    SELECT DISTINCT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, PropertyKey,
           CASE upper(trim(ExemptionCode)) WHEN 'XGHS' THEN 'HS' WHEN 'XO65' THEN 'OV65' WHEN 'XSPO' THEN 'OV65S'
                WHEN 'XDIS' THEN 'DP' WHEN 'XDSP' THEN 'DPS' WHEN 'ABAT' THEN 'AB' WHEN 'FRPT' THEN 'FR' WHEN 'HIST' THEN 'HT'
                WHEN 'M500' THEN 'EX366' WHEN 'POLL' THEN 'PC' WHEN 'SOLR' THEN 'SO' END AS code
    FROM exemption_qualify
    WHERE coalesce(upper(trim(DeletedFlag)), '') <> 'Y' AND TRY_CAST(trim(AuditTaxYear) AS INTEGER) IS NOT NULL
), qs AS (
    SELECT * FROM q WHERE code IS NOT NULL
), a AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, * FROM appraisal_account WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
), l AS (
    SELECT yr, PropertyKey, 'HS' AS code FROM a WHERE upper(trim(GenHSExemption)) = 'Y'
    UNION SELECT yr, PropertyKey, 'OV65' FROM a WHERE upper(trim(Ov65Exemption)) = 'Y'
    UNION SELECT yr, PropertyKey, 'OV65S' FROM a WHERE upper(trim(Ov65SSExemption)) = 'Y'
    UNION SELECT yr, PropertyKey, 'DP' FROM a WHERE upper(trim(DPExemption)) = 'Y'
    UNION SELECT yr, PropertyKey, 'DPS' FROM a WHERE upper(trim(DSSExemption)) = 'Y'
    UNION SELECT yr, PropertyKey, 'AB' FROM a WHERE upper(trim(AbatementExemption)) = 'Y'
    UNION SELECT yr, PropertyKey, 'FR' FROM a WHERE upper(trim(FreeportExemption)) = 'Y'
    UNION SELECT yr, PropertyKey, 'HT' FROM a WHERE upper(trim(HistExemption)) = 'Y'
    UNION SELECT yr, PropertyKey, 'EX366' FROM a WHERE upper(trim(Min500Exemption)) = 'Y'
    UNION SELECT yr, PropertyKey, 'PC' FROM a WHERE upper(trim(PollutionConExemption)) = 'Y'
    UNION SELECT yr, PropertyKey, 'SO' FROM a WHERE upper(trim(SolarWindExemption)) = 'Y'
)
SELECT yr AS year, PropertyKey AS property_key, code AS exemption_code, 'qualification_only' AS side
FROM (SELECT * FROM qs EXCEPT SELECT * FROM l)
UNION ALL
SELECT yr, PropertyKey, code, 'ledger_only' FROM (SELECT * FROM l EXCEPT SELECT * FROM qs)
