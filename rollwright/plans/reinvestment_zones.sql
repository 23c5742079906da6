-- builds on: zone_properties
-- Base value of each zone per unit and year beside the properties linked to it.
SELECT z.year, z.zone_code, z.unit_code, z.description, z.base_year, z.base_value, count(p.property_key) AS property_count,
       coalesce(sum(p.land_value), 0) AS land_total, coalesce(sum(p.improvement_value), 0) AS improvement_total
FROM (SELECT DISTINCT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, upper(trim(ZoneCode)) AS zone_code, trim(JurisdictionCode) AS unit_code,
             nullif(trim(ZoneDescription), '') AS description, BaseYear AS base_year, BaseValue AS base_value
      FROM code_record WHERE RecordKind = 'zone_value' AND TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL) z
LEFT JOIN zone_properties p ON p.year = z.year AND p.zone_code = z.zone_code AND p.unit_code = z.unit_code
GROUP BY ALL
