-- Yearly groups of partial homesteads sharing an owner name over at least two properties.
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
), names AS (
    SELECT nm FROM cand GROUP BY nm HAVING count(DISTINCT PropertyKey) >= 2
), g AS (
    SELECT nm, yr, 'LEGACY HS: ' || array_to_string(list_sort(list_distinct(list(PropertyKey))), ',') AS group_name
    FROM cand WHERE nm IN (SELECT nm FROM names) GROUP BY nm, yr
)
SELECT c.nm AS owner_name, c.yr AS year, c.PropertyKey AS property_key, g.group_name,
       lpad(CAST(CAST(('0x' || substr(md5(g.group_name), 1, 8)) AS BIGINT) % 1000000 AS VARCHAR), 6, '0') AS group_hash
FROM cand c JOIN g ON g.nm = c.nm AND g.yr = c.yr
