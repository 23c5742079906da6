-- Each building additive as a flat-valued building numbered after the property's last sequence.
WITH b AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, *, max(ImprovementSeq) OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey) AS last_seq
    FROM appraisal_improvement WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey, ImprovementSeq ORDER BY cID DESC) = 1
), a AS (
    SELECT DISTINCT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, PropertyKey, ImprovementSeq, cID,
           upper(nullif(trim(ImprovementAdditiveDescription), '')) AS description, ImprovementAdditiveValue AS flat_value
    FROM property_record WHERE RecordKind = 'improvement_additive'
)
SELECT a.yr AS year, a.PropertyKey AS property_key,
       CAST(last_seq + row_number() OVER (PARTITION BY a.yr, a.PropertyKey ORDER BY a.ImprovementSeq, a.cID) AS INTEGER) AS improvement_seq,
       a.ImprovementSeq AS parent_seq, 'I' AS improvement_type, description, upper(nullif(trim(PropUse), '')) AS use_code,
       upper(nullif(trim(Class), '')) AS class,
       CASE WHEN ImprovementEffectiveAge > 0 THEN ImprovementEffectiveAge WHEN YearBuilt <> 0 THEN YearBuilt END AS effective_year, flat_value
FROM a JOIN b ON b.yr = a.yr AND b.PropertyKey = a.PropertyKey AND b.ImprovementSeq = a.ImprovementSeq
