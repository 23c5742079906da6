-- Homestead, over-65 and disabled grants per unit and year where the local or state amount is positive.
WITH t AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, trim(JurisdictionCode) AS code, *
    FROM taxing_jurisdiction
), v AS (
    SELECT * FROM t WHERE yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, yr ORDER BY cID DESC) = 1
), g AS (
    SELECT code, yr, 'HS' AS ex, LocalGenHSValGrnt AS l, StateGenHSValGrnt AS s, LocalGenHSPctGrnt * 100 AS p FROM v
    UNION ALL SELECT code, yr, 'OV65', LocalOV65ValGrnt, StateOV65ValGrnt, NULL FROM v
    UNION ALL SELECT code, yr, 'DP', LocalDPValGrnt, StateDPValGrnt, NULL FROM v
)
SELECT code AS unit_code, yr AS year, ex AS exemption_code, CAST(coalesce(l, 0) AS DECIMAL(18,2)) AS local_amount,
       CAST(coalesce(s, 0) AS DECIMAL(18,2)) AS state_amount, CAST(p AS DECIMAL(12,6)) AS local_percent
FROM g
WHERE coalesce(l > 0, false) OR coalesce(s > 0, false)
