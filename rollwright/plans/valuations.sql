-- Valuation rows by property type from the latest appraisal-district row.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), cad AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr,
           CASE WHEN left(trim(PropType), 1) = 'R' THEN CASE WHEN trim(PropUsage) = 'M3' THEN 'MH' ELSE 'R' END
                WHEN left(trim(PropType), 1) IN ('I', 'P') THEN 'P'
                WHEN left(trim(PropType), 1) = 'M' THEN 'MN' END AS ptype, *
    FROM acct
    WHERE trim(JurisdictionCd) = 'CAD' AND TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey ORDER BY cID DESC) = 1
), kinds(ptype, value_type, is_primary) AS (
    VALUES ('R', 'cost-local', false), ('R', 'flat', true), ('MH', 'cost-local', false), ('MH', 'flat', true),
           ('MN', 'flat', true), ('P', 'bpp', false)
)
SELECT c.yr AS year, c.PropertyKey AS property_key, k.value_type, k.is_primary,
       CAST(TotalMarketVal AS DECIMAL(18,2)) AS market_value, CAST(TotalLandVal AS DECIMAL(18,2)) AS land_value,
       CAST(TotalImprovementVal AS DECIMAL(18,2)) AS improvement_value
FROM cad c JOIN kinds k ON k.ptype = c.ptype
