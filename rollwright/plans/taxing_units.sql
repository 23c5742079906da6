-- Latest description per unit code: the row of its highest year, ties by highest version.
WITH t AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, trim(JurisdictionCode) AS code, *
    FROM taxing_jurisdiction
), last_row AS (
    SELECT * FROM t WHERE yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY yr DESC, cID DESC) = 1
)
SELECT code AS unit_code, trim(JurisdictionName) AS unit_name, trim(JurisdictionType) AS unit_type_code,
       CASE trim(JurisdictionType)
           WHEN 'CITY' THEN 'City' WHEN 'SCHL' THEN 'School' WHEN 'CNTY' THEN 'County'
           WHEN 'ESD' THEN 'Emergency Services' WHEN 'WATR' THEN 'Water' WHEN 'JRCL' THEN 'Junior College'
           WHEN 'MUD' THEN 'Municipal Utility' WHEN 'CAD' THEN 'Appraisal District' END AS unit_type_name,
       yr AS last_year, yr >= 2020 AS active
FROM last_row
