-- Latest account rows with a positive amount the ledger never converts.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), parsed AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, trim(JurisdictionCd) AS unit, * FROM acct
), src AS (
    SELECT * FROM parsed WHERE yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY yr, PropertyKey, OwnerKey, unit ORDER BY cID DESC) = 1
)
SELECT yr AS year, PropertyKey AS property_key, OwnerKey AS owner_key, unit AS unit_code, 'Hb1200Val' AS column_name,
       CAST(Hb1200Val AS DECIMAL(18,2)) AS amount FROM src WHERE Hb1200Val > 0
UNION ALL
SELECT yr, PropertyKey, OwnerKey, unit, 'MiscVal', CAST(MiscVal AS DECIMAL(18,2)) FROM src WHERE MiscVal > 0
