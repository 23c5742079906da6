-- Accounts of each year in the order of their owners' names, numbered, with the appraised value carried forward.
WITH cad AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, * FROM appraisal_account
    WHERE trim(JurisdictionCd) = 'CAD' AND TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year, PropertyKey, OwnerKey ORDER BY cID DESC) = 1
), owner AS (
    SELECT OwnerKey, CASE WHEN upper(trim(ConfidentialOwner)) = 'T' THEN 'CONFIDENTIAL OWNER' ELSE upper(trim(OwnerNameOne)) END AS name
    FROM owner_version QUALIFY row_number() OVER (PARTITION BY OwnerKey ORDER BY cID DESC) = 1
)
SELECT year, row_number() OVER line AS line_number, coalesce(name, '') AS owner_name, PropertyKey AS property_key,
       cad.OwnerKey AS owner_key, TotalMarketVal AS market_value, TotalAppraisedVal AS appraised_value,
       sum(TotalAppraisedVal) OVER line AS carried_forward
FROM cad LEFT JOIN owner ON owner.OwnerKey = cad.OwnerKey
WINDOW line AS (PARTITION BY year ORDER BY coalesce(name, ''), PropertyKey, cad.OwnerKey)
