-- Map ID and account cross-reference per property and year.
SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS year, PropertyKey AS property_key,
       max(nullif(trim(MapIdCode), '')) AS map_id, max(nullif(trim(AcctXRef), '')) AS account_ref
FROM property_year
WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) IS NOT NULL
GROUP BY ALL
