-- Value breakdown per account row and taxing unit, with the unit's latest rate.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), parsed AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, trim(JurisdictionCd) AS unit,
           regexp_replace(UndividedIntFrac, '[ \t' || chr(160) || ']', '', 'g') AS spaceless,
           -- One comma and no point: a decimal comma.
           CASE WHEN regexp_full_match(spaceless, '[^,.]*,[^,.]*') THEN replace(spaceless, ',', '.')
                ELSE replace(spaceless, ',', '') END AS share, *
    FROM acct
), top_version AS (
    SELECT yr, PropertyKey, OwnerKey, unit, max(cID) AS top_cid
    FROM parsed WHERE yr IS NOT NULL
    GROUP BY ALL
), picked AS (
    SELECT p.* FROM parsed p
    JOIN top_version t ON p.yr = t.yr AND p.PropertyKey = t.PropertyKey AND p.OwnerKey = t.OwnerKey
        AND p.unit = t.unit AND p.cID = t.top_cid
), rates AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, trim(JurisdictionCode) AS unit, TotalTaxRate AS rate
    FROM taxing_jurisdiction
    QUALIFY row_number() OVER (PARTITION BY yr, unit ORDER BY cID DESC) = 1
)
SELECT DISTINCT
    p.yr AS year,
    p.PropertyKey AS property_key,
    p.OwnerKey AS owner_key,
    p.unit AS unit_code,
    CAST(p.TotalMarketVal AS DECIMAL(18,2)) AS market_value,
    CAST(p.OtherLandVal + p.UnqualAgTimberLandVal AS DECIMAL(18,2)) AS land_nhs_value,
    CAST(p.AgLandProdVal + p.TimberLandProdVal + p.RestrictedUseTimberProdVal AS DECIMAL(18,2)) AS su_value,
    CAST(p.TotalMarketVal - p.ProductivityLossVal AS DECIMAL(18,2)) AS appraised_value,
    CAST(CASE WHEN p.LimitedAppraisedVal > 0 THEN p.TotalMarketVal - p.LimitedAppraisedVal ELSE 0 END AS DECIMAL(18,2)) AS limitation_value,
    CAST(p.HomesiteCapLossVal AS DECIMAL(18,2)) AS hs_limitation,
    CAST(CASE WHEN p.LimitedAppraisedVal > 0 THEN p.TotalMarketVal - p.LimitedAppraisedVal ELSE 0 END
         - p.HomesiteCapLossVal AS DECIMAL(18,2)) AS cb_limitation,
    CAST(p.TotalAppraisedVal AS DECIMAL(18,2)) AS net_appraised,
    CAST(p.TotalTaxableVal AS DECIMAL(18,2)) AS taxable_value,
    CAST(p.TotalTaxLevy AS DECIMAL(18,2)) AS actual_tax,
    coalesce(TRY_CAST(p.share AS DECIMAL(18,6)) * 100 <> 100, false) AS is_udi,
    CAST(coalesce(r.rate, 0) AS DECIMAL(9,6)) AS total_rate
FROM picked p
LEFT JOIN rates r ON r.yr = p.yr AND r.unit = p.unit
