-- After loading twice into an empty table: the lowest-version row of each trimmed unit code and year.
WITH t AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, trim(JurisdictionCode) AS code, *
    FROM taxing_jurisdiction
)
SELECT code AS unit_code, yr AS year, trim(JurisdictionName) AS unit_name, cID AS source_cid
FROM t WHERE yr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, yr ORDER BY cID ASC) = 1
