-- Segments of existing buildings with area, type and depreciation.
WITH s AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, * FROM improvement_segment WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey, ImprovementSeq, DWSEGSEQ ORDER BY cID DESC) = 1
), b AS (
    SELECT DISTINCT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, PropertyKey, ImprovementSeq FROM appraisal_improvement
)
SELECT s.yr AS year, s.PropertyKey AS property_key, s.ImprovementSeq AS improvement_seq, DWSEGSEQ AS segment_seq,
       upper(trim(DWSTRCODE)) AS segment_type,
       CAST(CASE WHEN CalculatedSize > 0 THEN CalculatedSize ELSE OverrideSize END AS DECIMAL(18,3)) AS area,
       CAST(coalesce(PhyDepreFact * 100, 100) AS DECIMAL(12,6)) AS phys_pct,
       CAST(CalculatedValue AS DECIMAL(18,2)) AS value, CAST(MarketValue AS DECIMAL(18,2)) AS market_value,
       CASE WHEN YearBuilt <> 0 THEN YearBuilt END AS year_built
FROM s SEMI JOIN b ON b.yr = s.yr AND b.PropertyKey = s.PropertyKey AND b.ImprovementSeq = s.ImprovementSeq
