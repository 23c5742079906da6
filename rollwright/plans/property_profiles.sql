-- State code, school and city unit per property-year; business properties list their state codes.
WITH py AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, PropertyKey, upper(nullif(trim(StateCd), '')) AS sc,
           upper(trim(PropertyType)) AS pt
    FROM property_year WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) IS NOT NULL
), prof AS (
    SELECT yr, PropertyKey, max(sc) AS state_code, max(pt) AS pt,
           CASE WHEN count(sc) > 0 THEN array_to_string(list_sort(list_distinct(list(sc))), ', ') END AS all_codes
    FROM py GROUP BY ALL
), units AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, PropertyKey,
           min(CASE WHEN trim(JurisdictionType) = 'SCHL' THEN trim(JurisdictionCd) END) AS school_unit,
           min(CASE WHEN trim(JurisdictionType) = 'CITY' THEN trim(JurisdictionCd) END) AS city_unit
    FROM appraisal_account GROUP BY ALL
)
SELECT p.yr AS year, p.PropertyKey AS property_key, state_code, school_unit, city_unit,
       CASE WHEN pt IN ('PERS', 'INDS') THEN all_codes ELSE state_code END AS state_codes
FROM prof p LEFT JOIN units u ON u.yr = p.yr AND u.PropertyKey = p.PropertyKey
