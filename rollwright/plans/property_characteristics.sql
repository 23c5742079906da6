-- Largest business, utility and zoning code and any late-filing flag per property-year.
WITH r AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, * EXCLUDE (TaxYear) FROM property_record
), rows AS (
    SELECT year, PropertyKey, DqBusinessType AS business, NULL AS utility, NULL AS zoning, false AS late
    FROM (SELECT * FROM r WHERE RecordKind = 'personal_segment'
          QUALIFY row_number() OVER (PARTITION BY year, PropertyKey, DWPERSEQ ORDER BY cID DESC) = 1)
    UNION ALL
    SELECT year, PropertyKey, NULL, CASE WHEN upper(trim(ImprovementFeatureType)) = 'UTIL' THEN ImprovementFeatureCode END, NULL, false
    FROM r WHERE RecordKind = 'improvement_feature'
    UNION ALL
    SELECT year, PropertyKey, NULL, NULL, CASE WHEN upper(trim(LandCharType)) = 'ZONE' THEN LandCharCode END, false
    FROM r WHERE RecordKind = 'land_characteristic'
    UNION ALL
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER), PropertyKey, NULL, NULL, NULL, coalesce(upper(trim(LateRenditionPenaltyFlag)) = 'Y', false) FROM property_year
    UNION ALL
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey, NULL, NULL, NULL, coalesce(upper(trim(LateRendition)) = 'Y', false) FROM appraisal_account
)
SELECT year, PropertyKey AS property_key, max(upper(nullif(trim(business), ''))) AS business_code,
       max(upper(nullif(trim(utility), ''))) AS utility_code, max(upper(nullif(trim(zoning), ''))) AS zoning_code, bool_or(late) AS late_filing
FROM rows WHERE year IS NOT NULL GROUP BY year, PropertyKey
