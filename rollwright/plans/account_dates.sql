-- Dated facts of the latest appraisal-district row per year and property, one row each.
WITH a AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, * FROM appraisal_account
    WHERE trim(JurisdictionCd) = 'CAD' AND TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey ORDER BY cID DESC) = 1
), e AS (
    SELECT yr, PropertyKey, 'appraisal' AS kind, AppraisalDt AS packed FROM a
    UNION ALL SELECT yr, PropertyKey, 'deferral', TaxDeferralDt FROM a
    UNION ALL SELECT yr, PropertyKey, 'rendition', RenditionRcvdDt FROM a
    UNION ALL SELECT yr, PropertyKey, 'extension_1', Renditiont1Dt FROM a WHERE upper(trim(Renditiont1)) = 'Y'
    UNION ALL SELECT yr, PropertyKey, 'extension_2', Renditiont2Dt FROM a WHERE upper(trim(Renditiont2)) = 'Y'
)
SELECT yr AS year, PropertyKey AS property_key, kind, CAST(try_strptime(trim(packed), '%Y%m%d') AS DATE) AS event_date
FROM e WHERE regexp_full_match(trim(packed), '[0-9]{8}') AND try_strptime(trim(packed), '%Y%m%d') IS NOT NULL
