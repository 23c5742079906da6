-- Property master per year from the latest appraisal-district row.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), cad AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, * FROM acct
    WHERE trim(JurisdictionCd) = 'CAD' AND TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey ORDER BY cID DESC) = 1
), prot AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, PropertyKey, bool_or(coalesce(upper(trim(ACCSTS)) = 'PROT', false)) AS p
    FROM property_year GROUP BY ALL
)
SELECT c.yr AS year, c.PropertyKey AS property_key,
       CASE WHEN left(trim(PropType), 1) = 'R' THEN CASE WHEN trim(PropUsage) = 'M3' THEN 'MH' ELSE 'R' END
            WHEN left(trim(PropType), 1) IN ('I', 'P') THEN 'P'
            WHEN left(trim(PropType), 1) = 'M' THEN 'MN' END AS property_type,
       CASE WHEN regexp_full_match(trim(TaxDeferralDt), '[0-9]{8}') THEN CAST(try_strptime(trim(TaxDeferralDt), '%Y%m%d') AS DATE) END AS deferral_date,
       coalesce(p.p, false) AS under_appeal,
       coalesce(upper(trim(LateRendition)) <> 'N', true) AS late_penalty
FROM cad c LEFT JOIN prot p ON p.yr = c.yr AND p.PropertyKey = c.PropertyKey
