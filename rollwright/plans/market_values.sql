-- Property-level values per year from the latest appraisal-district row.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), cad AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, * FROM acct
    WHERE trim(JurisdictionCd) = 'CAD' AND TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey ORDER BY cID DESC) = 1
)
SELECT yr AS year, PropertyKey AS property_key, CAST(TotalLandVal AS DECIMAL(18,2)) AS land_value,
       CAST(TotalImprovementVal AS DECIMAL(18,2)) AS improvement_value, CAST(TotalMarketVal AS DECIMAL(18,2)) AS market_value,
       CAST(ProductivityLossVal AS DECIMAL(18,2)) AS productivity_loss,
       CAST(CASE WHEN LimitedAppraisedVal > 0 THEN LimitedAppraisedVal ELSE TotalAppraisedVal END AS DECIMAL(18,2)) AS appraised_value,
       CAST(HomesiteNewPersonalVal + OtherNewPersonalVal AS DECIMAL(18,2)) AS new_business_value,
       CASE WHEN regexp_full_match(trim(AppraisalDt), '[0-9]{8}') THEN CAST(try_strptime(trim(AppraisalDt), '%Y%m%d') AS DATE) END AS appraisal_date
FROM cad
