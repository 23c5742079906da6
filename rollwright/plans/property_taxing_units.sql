-- Property-year-unit bridge; the unit type from the pair's highest-version row.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), parsed AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, trim(JurisdictionCd) AS unit, * FROM acct
)
SELECT yr AS year, PropertyKey AS property_key, unit AS unit_code, trim(JurisdictionType) AS unit_type
FROM parsed WHERE yr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY yr, PropertyKey, unit ORDER BY cID DESC) = 1
