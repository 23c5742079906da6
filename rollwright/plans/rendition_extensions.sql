-- 30-day and 45-day extension requests per business property-year.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), cad AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, * FROM acct
    WHERE trim(JurisdictionCd) = 'CAD' AND TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey ORDER BY cID DESC) = 1
), r AS (
    SELECT yr, PropertyKey, 30 AS days, Renditiont1 AS flag, Renditiont1Dt AS dt FROM cad WHERE left(trim(PropType), 1) IN ('P', 'I')
    UNION ALL
    SELECT yr, PropertyKey, 45, Renditiont2, Renditiont2Dt FROM cad WHERE left(trim(PropType), 1) IN ('P', 'I')
), t AS (
    SELECT yr, PropertyKey, days, CASE upper(trim(flag)) WHEN 'Y' THEN true WHEN 'N' THEN false END AS requested,
           CASE WHEN regexp_full_match(trim(dt), '[0-9]{8}') THEN CAST(try_strptime(trim(dt), '%Y%m%d') AS DATE) END AS request_date
    FROM r
)
SELECT yr AS year, PropertyKey AS property_key, days, requested, request_date FROM t
WHERE requested IS NOT NULL OR request_date IS NOT NULL
