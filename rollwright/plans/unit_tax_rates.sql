-- Rate breakdown per unit and year from the highest-version row.
WITH t AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, trim(JurisdictionCode) AS code, *
    FROM taxing_jurisdiction
), v AS (
    SELECT * FROM t WHERE yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, yr ORDER BY cID DESC) = 1
)
SELECT code AS unit_code, yr AS year, CAST(TotalTaxRate AS DECIMAL(9,6)) AS total_rate,
       CAST(JurisdictionISRate AS DECIMAL(9,6)) AS is_rate, CAST(MORate AS DECIMAL(9,6)) AS mo_rate,
       coalesce(upper(trim(FrozenTaxCeilingFlag)) = 'Y', false) AS has_ceiling
FROM v
