-- Frequency of every raw value of each exemption flag column and whether the ledger fires on it.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), v AS (
    SELECT 'GenHSExemption' AS column_name, GenHSExemption AS value, coalesce(upper(trim(GenHSExemption)) = 'Y', false) AS fires FROM acct
    UNION ALL SELECT 'Ov65Exemption' AS column_name, Ov65Exemption AS value, coalesce(upper(trim(Ov65Exemption)) = 'Y', false) AS fires FROM acct
    UNION ALL SELECT 'Ov65SSExemption' AS column_name, Ov65SSExemption AS value, coalesce(upper(trim(Ov65SSExemption)) = 'Y', false) AS fires FROM acct
    UNION ALL SELECT 'DPExemption' AS column_name, DPExemption AS value, coalesce(upper(trim(DPExemption)) = 'Y', false) AS fires FROM acct
    UNION ALL SELECT 'DSSExemption' AS column_name, DSSExemption AS value, coalesce(upper(trim(DSSExemption)) = 'Y', false) AS fires FROM acct
    UNION ALL SELECT 'DVExemptionCd' AS column_name, DVExemptionCd AS value, coalesce(trim(DVExemptionCd) <> '', false) AS fires FROM acct
    UNION ALL SELECT 'AbsExemption' AS column_name, AbsExemption AS value, coalesce(upper(trim(AbsExemption)) = 'Y', false) AS fires FROM acct
    UNION ALL SELECT 'FreeportExemption' AS column_name, FreeportExemption AS value, coalesce(upper(trim(FreeportExemption)) = 'Y', false) AS fires FROM acct
    UNION ALL SELECT 'GoodsInTranExemption' AS column_name, GoodsInTranExemption AS value, coalesce(upper(trim(GoodsInTranExemption)) = 'Y', false) AS fires FROM acct
    UNION ALL SELECT 'SolarWindExemption' AS column_name, SolarWindExemption AS value, coalesce(upper(trim(SolarWindExemption)) = 'Y', false) AS fires FROM acct
    UNION ALL SELECT 'HistExemption' AS column_name, HistExemption AS value, coalesce(upper(trim(HistExemption)) = 'Y', false) AS fires FROM acct
    UNION ALL SELECT 'FTZExemption' AS column_name, FTZExemption AS value, coalesce(upper(trim(FTZExemption)) = 'Y', false) AS fires FROM acct
    UNION ALL SELECT 'Min500Exemption' AS column_name, Min500Exemption AS value, coalesce(upper(trim(Min500Exemption)) = 'Y', false) AS fires FROM acct
    UNION ALL SELECT 'PollutionConExemption' AS column_name, PollutionConExemption AS value, coalesce(upper(trim(PollutionConExemption)) = 'Y', false) AS fires FROM acct
    UNION ALL SELECT 'AbatementExemption' AS column_name, AbatementExemption AS value, coalesce(upper(trim(AbatementExemption)) = 'Y', false) AS fires FROM acct
)
SELECT column_name, value, count(*) AS row_count, bool_or(fires) AS fires FROM v GROUP BY column_name, value
