-- One account per year, property and owner from the best jurisdiction row, with the prior-year cap.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), parsed AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, trim(JurisdictionCd) AS unit,
           regexp_replace(UndividedIntFrac, '[ \t' || chr(160) || ']', '', 'g') AS spaceless,
           -- One comma and no point: a decimal comma.
           CASE WHEN regexp_full_match(spaceless, '[^,.]*,[^,.]*') THEN replace(spaceless, ',', '.')
                ELSE replace(spaceless, ',', '') END AS share,
           CASE WHEN trim(JurisdictionCd) = 'CAD' OR trim(JurisdictionType) = 'CAD' THEN 0
                WHEN trim(JurisdictionCd) = 'CNTY' OR trim(JurisdictionType) = 'CNTY' THEN 1 ELSE 2 END AS pick, *
    FROM acct WHERE OwnerKey <> 0
), src AS (
    SELECT * FROM parsed WHERE yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY yr, PropertyKey, OwnerKey ORDER BY pick, cID DESC) = 1
)
SELECT s.yr AS year, s.PropertyKey AS property_key, s.OwnerKey AS owner_key,
       TRY_CAST(CASE WHEN starts_with(trim(s.PropType), 'M') THEN 100
            WHEN regexp_full_match(s.share, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(s.share AS DECIMAL(18,6)) * 100 END
            AS DECIMAL(12,6)) AS owner_pct,
       CAST(s.TotalMarketVal AS DECIMAL(18,2)) AS market_value,
       CAST(s.TotalMarketVal - s.ProductivityLossVal AS DECIMAL(18,2)) AS appraised_value,
       CAST(s.HomesiteCapVal AS DECIMAL(18,2)) AS cap_value,
       CAST(CASE WHEN p.HomesiteCapVal IS NOT NULL THEN p.HomesiteCapVal * 0.10 ELSE 0 END AS DECIMAL(18,2)) AS allowed_increase,
       CAST(CASE WHEN p.HomesiteCapVal IS NOT NULL THEN p.HomesiteCapVal * 1.10 ELSE 0 END AS DECIMAL(18,2)) AS max_value
FROM src s
LEFT JOIN src p ON p.yr = s.yr - 1 AND p.PropertyKey = s.PropertyKey AND p.OwnerKey = s.OwnerKey AND p.unit = s.unit
