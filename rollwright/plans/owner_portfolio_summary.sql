-- Properties, units and appraisal-district market value per owner and year.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), parsed AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, trim(JurisdictionCd) AS unit, * FROM acct
), src AS (
    SELECT * FROM parsed WHERE yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY yr, PropertyKey, OwnerKey, unit ORDER BY cID DESC) = 1
), o AS (
    SELECT OwnerKey, trim(OwnerNameOne) AS nm FROM owner_version
    QUALIFY row_number() OVER (PARTITION BY OwnerKey ORDER BY cID DESC) = 1
)
SELECT s.OwnerKey AS owner_key, yr AS year, any_value(o.nm) AS owner_name, count(DISTINCT PropertyKey) AS property_count,
       count(DISTINCT unit) AS unit_count,
       CAST(coalesce(sum(CASE WHEN unit = 'CAD' THEN TotalMarketVal END), 0) AS DECIMAL(28,2)) AS market_total
FROM src s LEFT JOIN o ON o.OwnerKey = s.OwnerKey
GROUP BY s.OwnerKey, yr
