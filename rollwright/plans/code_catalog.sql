-- Property types at year 0 and building classes per year.
SELECT DISTINCT 'PropertyType' AS kind, 0 AS year, upper(trim(PropertyType)) AS name,
       CASE upper(trim(PropertyType)) WHEN 'REAL' THEN 'R' WHEN 'MINR' THEN 'MN' WHEN 'PERS' THEN 'P' WHEN 'INDS' THEN 'P'
            ELSE upper(trim(PropertyType)) END AS code
FROM property_year
WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) IS NOT NULL AND upper(trim(PropertyType)) <> ''
UNION ALL
SELECT DISTINCT 'ImprovementClass', TRY_CAST(trim(TaxYear) AS INTEGER), coalesce(upper(nullif(trim(Class), '')), '(Empty)'),
       coalesce(upper(nullif(trim(Class), '')), '(Empty)')
FROM appraisal_improvement
WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
