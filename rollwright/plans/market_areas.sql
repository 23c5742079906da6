-- Neighbourhood names, one row per window year at full land and building factors.
SELECT area_name, CAST(y.range AS INTEGER) AS year, CAST(100 AS DECIMAL(12,6)) AS land_pct, CAST(100 AS DECIMAL(12,6)) AS building_pct
FROM (SELECT DISTINCT upper(trim(NeighborhoodDescription)) AS area_name FROM code_record
      WHERE RecordKind = 'neighborhood' AND trim(NeighborhoodDescription) <> ''), range(2020, 2026) y
