-- Adjustments for the latest land rows whose market factor is below one.
WITH l AS (
    SELECT DISTINCT * FROM appraisal_land
), t AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, * FROM l WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey, DWLNDSEQ ORDER BY cID DESC) = 1
)
SELECT yr AS year, PropertyKey AS property_key, DWLNDSEQ AS land_seq, CAST(DWMFACTOR * 100 AS DECIMAL(12,6)) AS adjustment_percent
FROM t WHERE DWMFACTOR < 1
