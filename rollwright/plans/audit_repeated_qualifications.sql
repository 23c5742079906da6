-- Year, property and code with more than one distinct qualification row.
WITH q AS (
    SELECT DISTINCT * FROM exemption_qualify
)
SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS year, PropertyKey AS property_key, upper(trim(ExemptionCode)) AS exemption_code,
       count(*) AS row_count, array_to_string(list_sort(list_distinct(list(trim(JurisdictionCode)))), ',') AS jurisdictions
FROM q WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
