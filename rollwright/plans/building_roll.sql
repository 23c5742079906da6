-- builds on: improvement_additives
-- Main and additive buildings of each property-year, densely renumbered 1..n in sequence order, all flat-valued.
WITH b AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, * FROM (SELECT DISTINCT * FROM appraisal_improvement)
    WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey, ImprovementSeq ORDER BY cID DESC) = 1
), rows AS (
    SELECT yr AS year, PropertyKey AS property_key, ImprovementSeq AS improvement_seq, upper(trim(PropUse)) AS improvement_type,
           CAST(HomesiteCalcVal + OtherCalcVal - HomesiteAdditives - OtherAdditives - HomesiteExtra - OtherExtra AS DECIMAL(18,2)) AS flat_value
    FROM b
    UNION ALL
    SELECT year, property_key, improvement_seq, improvement_type, flat_value FROM improvement_additives
)
SELECT year, property_key, improvement_seq,
       CAST(row_number() OVER (PARTITION BY year, property_key ORDER BY improvement_seq) AS INTEGER) AS roll_seq,
       improvement_type, 'F' AS value_source, flat_value
FROM rows
