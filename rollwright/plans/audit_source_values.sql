-- Latest account rows that break the value identities, carry both caps, or lack a state code.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), parsed AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, trim(JurisdictionCd) AS unit, * FROM acct
), src AS (
    SELECT * FROM parsed WHERE yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY yr, PropertyKey, OwnerKey, unit ORDER BY cID DESC) = 1
), st AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, PropertyKey, max(nullif(trim(StateCd), '')) AS sc
    FROM property_year GROUP BY ALL
), l AS (
    SELECT s.*, st.sc,
           CASE WHEN LimitedAppraisedVal IS NULL THEN NULL WHEN LimitedAppraisedVal > 0 THEN TotalMarketVal - LimitedAppraisedVal ELSE 0 END AS lim
    FROM src s LEFT JOIN st ON st.yr = s.yr AND st.PropertyKey = s.PropertyKey
), c AS (
    SELECT yr, PropertyKey, OwnerKey, unit, 'net_identity' AS check_name FROM l
    WHERE NOT coalesce(TotalAppraisedVal = (TotalMarketVal - ProductivityLossVal) - lim, false)
    UNION ALL
    SELECT yr, PropertyKey, OwnerKey, unit, 'both_caps' FROM l
    WHERE HomesiteCapLossVal IS NULL OR lim IS NULL OR (HomesiteCapLossVal > 0 AND lim - HomesiteCapLossVal > 0)
    UNION ALL
    SELECT yr, PropertyKey, OwnerKey, unit, 'no_state_code' FROM l WHERE sc IS NULL
)
SELECT yr AS year, PropertyKey AS property_key, OwnerKey AS owner_key, unit AS unit_code, check_name FROM c
