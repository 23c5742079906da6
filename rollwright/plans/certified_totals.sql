-- Totals of the latest account rows per year, unit and property type, and per unit over all types.
WITH a AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, trim(JurisdictionCd) AS unit_code,
           CASE upper(substr(trim(PropType), 1, 1)) WHEN 'R' THEN 'R' WHEN 'I' THEN 'P' WHEN 'P' THEN 'P' WHEN 'M' THEN 'MN' ELSE 'OTHER' END AS kind, *
    FROM appraisal_account WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey, OwnerKey, trim(JurisdictionCd) ORDER BY cID DESC) = 1
), t AS (
    SELECT year, unit_code, CASE WHEN grouping(kind) = 1 THEN 'ALL' ELSE kind END AS property_type, count(*) AS account_count,
           coalesce(sum(TotalMarketVal), 0) AS m, coalesce(sum(TotalAppraisedVal), 0) AS v,
           coalesce(sum(TotalTaxableVal), 0) AS x, coalesce(sum(TotalTaxLevy), 0) AS l
    FROM a GROUP BY GROUPING SETS ((year, unit_code, kind), (year, unit_code))
), u AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS year, trim(JurisdictionCode) AS unit_code, trim(JurisdictionName) AS unit_name
    FROM taxing_jurisdiction
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(AuditTaxYear) AS INTEGER), trim(JurisdictionCode) ORDER BY cID DESC) = 1
)
SELECT t.year, t.unit_code, property_type, unit_name, account_count, m AS market_total, v AS appraised_total, x AS taxable_total, l AS levy_total
FROM t LEFT JOIN u ON u.year = t.year AND u.unit_code = t.unit_code
