-- Latest account rows with no known taxing unit in that year or no owner.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), parsed AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, trim(JurisdictionCd) AS unit, * FROM acct
), src AS (
    SELECT * FROM parsed WHERE yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY yr, PropertyKey, OwnerKey, unit ORDER BY cID DESC) = 1
), units AS (
    SELECT DISTINCT trim(JurisdictionCode) AS unit, TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr FROM taxing_jurisdiction
), r AS (
    SELECT s.yr, s.PropertyKey, s.OwnerKey, s.unit, u.unit IS NULL AS no_unit, s.OwnerKey = 0 AS no_owner
    FROM src s LEFT JOIN units u ON u.unit = s.unit AND u.yr = s.yr
)
SELECT yr AS year, PropertyKey AS property_key, OwnerKey AS owner_key, unit AS unit_code,
       CASE WHEN no_unit AND no_owner THEN 'no_unit_no_owner' WHEN no_unit THEN 'no_unit' ELSE 'no_owner' END AS reason
FROM r WHERE no_unit OR no_owner
