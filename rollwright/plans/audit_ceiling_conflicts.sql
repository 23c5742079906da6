-- Every code of property-years holding both an over-65 and a disability qualification.
WITH q AS (
    SELECT DISTINCT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, PropertyKey, upper(trim(ExemptionCode)) AS code
    FROM exemption_qualify
    WHERE coalesce(upper(trim(DeletedFlag)), '') <> 'Y' AND TRY_CAST(trim(AuditTaxYear) AS INTEGER) IS NOT NULL
), c AS (
    SELECT yr, PropertyKey FROM q GROUP BY ALL
    HAVING bool_or(code IN ('XO65', 'XSPO')) AND bool_or(code IN ('XDIS', 'XDSP'))
)
SELECT q.yr AS year, q.PropertyKey AS property_key, q.code AS exemption_code
FROM q JOIN c ON c.yr = q.yr AND c.PropertyKey = q.PropertyKey
