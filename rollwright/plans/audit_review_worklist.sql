-- Review worklist of current-year undetermined veteran tags with their explanation.
SELECT DISTINCT PropertyKey AS property_key, 'CVCU: ' || upper(trim(ExemptionCode)) || ' -> DV-UD' AS tag,
       'Legacy veteran code ' || upper(trim(ExemptionCode)) || ' converted to undetermined disabled veteran' AS explanation,
       '2025' AS year_label
FROM exemption_qualify
WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) = 2025 AND coalesce(upper(trim(DeletedFlag)), '') <> 'Y'
  AND upper(trim(ExemptionCode)) IN ('DV00', 'DV11', 'DV31')
