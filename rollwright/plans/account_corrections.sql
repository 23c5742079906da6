-- Re-issued account rows: first and latest version values side by side where they differ.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), parsed AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, trim(JurisdictionCd) AS unit, * FROM acct
    WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
), g AS (
    SELECT yr, PropertyKey, OwnerKey, unit, min(cID) AS old_cid, max(cID) AS new_cid FROM parsed GROUP BY ALL
    HAVING min(cID) <> max(cID)
), d AS (
    SELECT g.*, 'TotalMarketVal' AS column_name, CAST(o.TotalMarketVal AS VARCHAR) AS old_value, CAST(n.TotalMarketVal AS VARCHAR) AS new_value FROM g JOIN parsed o ON o.yr = g.yr AND o.PropertyKey = g.PropertyKey AND o.OwnerKey = g.OwnerKey AND o.unit = g.unit AND o.cID = g.old_cid JOIN parsed n ON n.yr = g.yr AND n.PropertyKey = g.PropertyKey AND n.OwnerKey = g.OwnerKey AND n.unit = g.unit AND n.cID = g.new_cid WHERE o.TotalMarketVal IS DISTINCT FROM n.TotalMarketVal
    UNION ALL SELECT g.*, 'TotalAppraisedVal' AS column_name, CAST(o.TotalAppraisedVal AS VARCHAR) AS old_value, CAST(n.TotalAppraisedVal AS VARCHAR) AS new_value FROM g JOIN parsed o ON o.yr = g.yr AND o.PropertyKey = g.PropertyKey AND o.OwnerKey = g.OwnerKey AND o.unit = g.unit AND o.cID = g.old_cid JOIN parsed n ON n.yr = g.yr AND n.PropertyKey = g.PropertyKey AND n.OwnerKey = g.OwnerKey AND n.unit = g.unit AND n.cID = g.new_cid WHERE o.TotalAppraisedVal IS DISTINCT FROM n.TotalAppraisedVal
    UNION ALL SELECT g.*, 'TotalTaxableVal' AS column_name, CAST(o.TotalTaxableVal AS VARCHAR) AS old_value, CAST(n.TotalTaxableVal AS VARCHAR) AS new_value FROM g JOIN parsed o ON o.yr = g.yr AND o.PropertyKey = g.PropertyKey AND o.OwnerKey = g.OwnerKey AND o.unit = g.unit AND o.cID = g.old_cid JOIN parsed n ON n.yr = g.yr AND n.PropertyKey = g.PropertyKey AND n.OwnerKey = g.OwnerKey AND n.unit = g.unit AND n.cID = g.new_cid WHERE o.TotalTaxableVal IS DISTINCT FROM n.TotalTaxableVal
    UNION ALL SELECT g.*, 'TotalTaxLevy' AS column_name, CAST(o.TotalTaxLevy AS VARCHAR) AS old_value, CAST(n.TotalTaxLevy AS VARCHAR) AS new_value FROM g JOIN parsed o ON o.yr = g.yr AND o.PropertyKey = g.PropertyKey AND o.OwnerKey = g.OwnerKey AND o.unit = g.unit AND o.cID = g.old_cid JOIN parsed n ON n.yr = g.yr AND n.PropertyKey = g.PropertyKey AND n.OwnerKey = g.OwnerKey AND n.unit = g.unit AND n.cID = g.new_cid WHERE o.TotalTaxLevy IS DISTINCT FROM n.TotalTaxLevy
)
SELECT DISTINCT yr AS year, PropertyKey AS property_key, OwnerKey AS owner_key, unit AS unit_code, column_name, old_cid, new_cid,
       old_value, new_value
FROM d
