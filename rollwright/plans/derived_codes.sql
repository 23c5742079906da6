-- builds on: appeal_reasons
-- Codes the converted data uses: deed types, appeal decisions and reasons, building classes, segment types and the undetermined veteran code per year.
SELECT DISTINCT * FROM (
    SELECT 'DeedType' AS kind, 0 AS year, nullif(trim(regexp_replace(upper(DWINSTYPE), '\s+', ' ', 'g')), '') AS code FROM appraisal_sale
    UNION ALL SELECT 'AppealDecision', 0, upper(nullif(trim(DWDISCODE), '')) FROM arb_protest
    UNION ALL SELECT 'AppealReason', 0, reason_code FROM appeal_reasons
    UNION ALL SELECT 'BuildingClass', 0, upper(nullif(trim(Class), '')) FROM appraisal_improvement
    UNION ALL SELECT 'SegmentType', 0, upper(nullif(trim(DWSTRCODE), '')) FROM improvement_segment
    UNION ALL SELECT 'ExemptionCode', TRY_CAST(trim(AuditTaxYear) AS INTEGER), 'DV-UD' FROM exemption_qualify
    WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) IS NOT NULL AND upper(trim(ExemptionCode)) IN ('DV00', 'DV11', 'DV31')
) WHERE code IS NOT NULL
