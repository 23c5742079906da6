-- The building table after a first load and a reload of 2024 and 2025: every year from the current source.
WITH i AS (
    SELECT DISTINCT * FROM appraisal_improvement
)
SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, PropertyKey AS property_key, ImprovementSeq AS improvement_seq,
       CAST(HomesiteCalcVal + OtherCalcVal AS DECIMAL(18,2)) AS flat_value
FROM i WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey, ImprovementSeq ORDER BY cID DESC) = 1
