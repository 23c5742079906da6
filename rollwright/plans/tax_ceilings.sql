-- Positive frozen tax ceilings attached to the property's over-65 or disability exemption by priority.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), parsed AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, trim(JurisdictionCd) AS unit, * FROM acct
), src AS (
    SELECT * FROM parsed WHERE yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY yr, PropertyKey, OwnerKey, unit ORDER BY cID DESC) = 1
), held AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, PropertyKey,
           arg_min(CASE upper(trim(ExemptionCode)) WHEN 'XO65' THEN 'OV65' WHEN 'XSPO' THEN 'OV65S' WHEN 'XDIS' THEN 'DP' WHEN 'XDSP' THEN 'DPS' END,
                   CASE upper(trim(ExemptionCode)) WHEN 'XO65' THEN 1 WHEN 'XSPO' THEN 2 WHEN 'XDIS' THEN 3 WHEN 'XDSP' THEN 4 END) AS code
    FROM exemption_qualify
    WHERE coalesce(upper(trim(DeletedFlag)), '') <> 'Y' AND upper(trim(ExemptionCode)) IN ('XO65', 'XSPO', 'XDIS', 'XDSP')
    GROUP BY ALL
)
SELECT s.yr AS year, s.PropertyKey AS property_key, OwnerKey AS owner_key, unit AS unit_code, h.code AS exemption_code,
       CAST(FrozenTaxCeiling AS DECIMAL(18,2)) AS ceiling_amount, TRY_CAST(trim(FrozenTaxYear) AS INTEGER) AS ceiling_year,
       CASE WHEN regexp_full_match(trim(FrozenTaxTransferPct), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(FrozenTaxTransferPct) AS DECIMAL(12,4)) END AS transfer_percent,
       coalesce(upper(trim(FrozenTaxStatus)) = 'FTXP', false) AS is_transfer
FROM src s JOIN held h ON h.yr = s.yr AND h.PropertyKey = s.PropertyKey
WHERE FrozenTaxCeiling > 0
