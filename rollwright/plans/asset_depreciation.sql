-- Asset value from pivoted attributes and the schedule step for the asset's age.
WITH a AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, PropertyKey, PerPropSeq, ALPSEQ,
           max(CASE WHEN upper(trim(AssetListKeyword)) = 'HISTCOST' THEN NumericValue END) AS hist,
           max(CASE WHEN upper(trim(AssetListKeyword)) IN ('UNITCOST', 'UNITPRICE') THEN NumericValue END) AS unit,
           max(CASE WHEN upper(trim(AssetListKeyword)) = 'YEARACQ' THEN NumericValue END) AS acq,
           max(CASE WHEN upper(trim(AssetListKeyword)) IN ('QUANTITY', 'QTY', 'UNITS') THEN NumericValue END) AS qty,
           max(upper(trim(SegmentCategory))) AS category
    FROM asset_attribute WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) IS NOT NULL
    GROUP BY ALL
), aged AS (
    SELECT *, CASE WHEN TRY_CAST(acq AS INTEGER) IS NULL OR TRY_CAST(acq AS INTEGER) = 0 THEN 0 ELSE greatest(yr - TRY_CAST(acq AS INTEGER), 0) END AS age
    FROM a
), s AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, trim(CategoryCode) AS category, DSCAGE,
           CAST(CASE WHEN DepreciationFactor > 1 THEN CAST(DepreciationFactor / 100 AS DECIMAL(12,6)) ELSE DepreciationFactor END AS DECIMAL(12,6)) AS f
    FROM depreciation_step WHERE trim(DepreciationScheduleCode) = 'B'
), m AS (
    SELECT g.*, (SELECT arg_max(s.f, s.DSCAGE) FROM s WHERE s.yr = g.yr AND s.category = g.category AND s.DSCAGE <= g.age) AS step_factor
    FROM aged g
), v AS (
    SELECT *, coalesce(step_factor, 0) AS factor,
           CAST(coalesce(CAST(unit AS DECIMAL(38,9)), CASE WHEN qty <> 0 THEN CAST(hist / qty AS DECIMAL(38,9)) END, CAST(hist AS DECIMAL(38,9)), CAST(0 AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS unit_cost
    FROM m
)
SELECT yr AS year, PropertyKey AS property_key, PerPropSeq AS segment_seq, ALPSEQ AS asset_seq, age,
       CAST(factor AS DECIMAL(12,6)) AS factor, CAST(unit_cost AS DECIMAL(18,3)) AS unit_cost,
       CAST(round(CAST(unit_cost AS DECIMAL(38,9)) * factor, 2) AS DECIMAL(18,2)) AS unit_value,
       CAST(round(CAST(unit_cost AS DECIMAL(38,9)) * factor * CAST(coalesce(qty, 1) AS DECIMAL(38,6)), 0) AS DECIMAL(18,0)) AS total_value
FROM v
