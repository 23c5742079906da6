-- Appraiser and review date per property-year from the latest appraisal-district row.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), cad AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, * FROM acct
    WHERE trim(JurisdictionCd) = 'CAD' AND TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey ORDER BY cID DESC) = 1
)
SELECT yr AS year, PropertyKey AS property_key, nullif(trim(AppraiserId), '') AS appraiser_id,
       CASE WHEN regexp_full_match(trim(AppraisalDt), '[0-9]{8}') THEN CAST(try_strptime(trim(AppraisalDt), '%Y%m%d') AS DATE) END AS review_date
FROM cad
