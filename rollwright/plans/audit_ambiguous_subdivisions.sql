-- Account prefixes with more than one subdivision name in a year.
WITH p AS (
    SELECT DISTINCT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, nullif(trim(upper(CASE WHEN regexp_matches(LegalDescription, '(^|\s)(LOT|LOTS|PT)(\s|$)', 'is') THEN regexp_extract(LegalDescription, '^(.*?)(?:^|\s)(?:LOT|LOTS|PT)(?:\s|$)', 1, 'is') ELSE LegalDescription END)), '') AS name, left(trim(AcctXRef), 5) AS prefix
    FROM property_year
    WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) IS NOT NULL AND regexp_matches(trim(AcctXRef), '^[0-9]{5}')
      AND NOT contains(trim(AcctXRef), '-') AND left(trim(AcctXRef), 1) NOT IN ('4', '5', '7', '8')
), r AS (
    SELECT * FROM p WHERE name IS NOT NULL
)
SELECT yr AS year, prefix, count(*) AS name_count, array_to_string(list_sort(list(name)), '; ') AS names
FROM r GROUP BY yr, prefix HAVING count(*) > 1
