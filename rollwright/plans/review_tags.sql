-- Current-year properties whose veteran code converts to the undetermined code.
SELECT DISTINCT PropertyKey AS property_key, upper(trim(ExemptionCode)) AS legacy_code,
       'CVCU: ' || upper(trim(ExemptionCode)) || ' -> DV-UD' AS tag
FROM exemption_qualify
WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) = 2025 AND coalesce(upper(trim(DeletedFlag)), '') <> 'Y'
  AND upper(trim(ExemptionCode)) IN ('DV00', 'DV11', 'DV31')
