-- Land and building value of each property in a reinvestment zone, per unit taking part in the zone.
WITH z AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, PropertyKey, min(upper(trim(ZoneCode))) AS zone_code
    FROM property_record WHERE RecordKind = 'property_zone' AND trim(ZoneCode) <> '' GROUP BY ALL
), u AS (
    SELECT DISTINCT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, upper(trim(ZoneCode)) AS zone_code, trim(JurisdictionCode) AS unit_code
    FROM code_record WHERE RecordKind = 'zone_value'
), a AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, PropertyKey, trim(JurisdictionCd) AS unit_code, TotalLandVal, TotalImprovementVal
    FROM appraisal_account
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey, trim(JurisdictionCd) ORDER BY cID DESC) = 1
)
SELECT a.year, a.PropertyKey AS property_key, z.zone_code, a.unit_code, TotalLandVal AS land_value, TotalImprovementVal AS improvement_value
FROM a JOIN z ON z.year = a.year AND z.PropertyKey = a.PropertyKey
JOIN u ON u.year = a.year AND u.zone_code = z.zone_code AND u.unit_code = a.unit_code
