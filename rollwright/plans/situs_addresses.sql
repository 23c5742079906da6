-- Distinct trimmed street addresses per property-year, the smallest marked primary.
WITH parts AS (
    SELECT DISTINCT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, PropertyKey, nullif(trim(SitusStNum), '') AS sn,
           nullif(trim(SitusStName), '') AS sname, nullif(trim(SitusCity), '') AS city
    FROM appraisal_account WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
)
SELECT yr AS year, PropertyKey AS property_key, sn AS street_number, sname AS street_name, city,
       row_number() OVER (PARTITION BY yr, PropertyKey ORDER BY sname ASC NULLS FIRST, sn ASC NULLS FIRST, city ASC NULLS FIRST) = 1 AS is_primary
FROM parts
