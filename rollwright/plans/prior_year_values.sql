-- Market value beside exactly the previous year's value of the same property.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), cad AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, PropertyKey, TotalMarketVal, cID FROM acct
    WHERE trim(JurisdictionCd) = 'CAD' AND TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey ORDER BY cID DESC) = 1
)
SELECT c.yr AS year, c.PropertyKey AS property_key, CAST(c.TotalMarketVal AS DECIMAL(18,2)) AS market_value,
       CAST(p.TotalMarketVal AS DECIMAL(18,2)) AS prior_value, CAST(c.TotalMarketVal - p.TotalMarketVal AS DECIMAL(18,2)) AS change
FROM cad c LEFT JOIN cad p ON p.yr = c.yr - 1 AND p.PropertyKey = c.PropertyKey
