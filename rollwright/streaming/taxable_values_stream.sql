-- Final state of the streamed taxable table: the batch taxable values of the whole account table.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), parsed AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, trim(JurisdictionCd) AS unit, * FROM acct
), picked AS (
    SELECT * FROM parsed WHERE yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY yr, PropertyKey, OwnerKey, unit ORDER BY cID DESC) = 1
), rates AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, trim(JurisdictionCode) AS unit, TotalTaxRate AS rate
    FROM taxing_jurisdiction
    QUALIFY row_number() OVER (PARTITION BY yr, unit ORDER BY cID DESC) = 1
)
SELECT p.yr AS year, p.PropertyKey AS property_key, p.OwnerKey AS owner_key, p.unit AS unit_code,
       CAST(p.TotalMarketVal AS DECIMAL(18,2)) AS market_value,
       CAST(p.TotalMarketVal - p.ProductivityLossVal AS DECIMAL(18,2)) AS appraised_value,
       CAST(p.TotalTaxableVal AS DECIMAL(18,2)) AS taxable_value,
       CAST(coalesce(r.rate, 0) AS DECIMAL(9,6)) AS total_rate
FROM picked p LEFT JOIN rates r ON r.yr = p.yr AND r.unit = p.unit
