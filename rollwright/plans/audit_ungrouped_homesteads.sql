-- Partial homesteads whose owner name has only one property over all years.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), src AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, * FROM acct
    WHERE trim(JurisdictionCd) = '01B' AND TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey, OwnerKey ORDER BY cID DESC) = 1
), o AS (
    SELECT OwnerKey, upper(trim(OwnerNameOne)) AS nm FROM owner_version
    QUALIFY row_number() OVER (PARTITION BY OwnerKey ORDER BY cID DESC) = 1
), cand AS (
    SELECT DISTINCT s.yr, s.PropertyKey, o.nm
    FROM src s JOIN o ON o.OwnerKey = s.OwnerKey
    WHERE upper(trim(GenHSExemption)) = 'Y' AND GenHSExemptionPct < 1 AND GenHSExemptionPct <> 0.5 AND o.nm <> ''
)
SELECT yr AS year, PropertyKey AS property_key, nm AS owner_name FROM cand
WHERE nm IN (SELECT nm FROM cand GROUP BY nm HAVING count(DISTINCT PropertyKey) = 1)
