-- Per-jurisdiction override of each collapsed exemption: a positive value, else a percent.
WITH q AS (
    SELECT DISTINCT * FROM exemption_qualify
), m AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, PropertyKey, upper(trim(ExemptionCode)) AS legacy_code,
           CASE upper(trim(ExemptionCode))
            WHEN 'XGHS' THEN 'HS' WHEN 'XO65' THEN 'OV65' WHEN 'XSPO' THEN 'OV65S' WHEN 'XDIS' THEN 'DP' WHEN 'XDSP' THEN 'DPS'
            WHEN 'XHSF' THEN 'FRSS' WHEN 'DV01' THEN 'DV1' WHEN 'DV03' THEN 'DV2' WHEN 'DV05' THEN 'DV3' WHEN 'DV07' THEN 'DV4'
            WHEN 'DV21' THEN 'DV1S' WHEN 'DV23' THEN 'DV2S' WHEN 'DV25' THEN 'DV3S' WHEN 'DV27' THEN 'DV4S'
            WHEN 'DV00' THEN 'DV-UD' WHEN 'DV11' THEN 'DV-UD' WHEN 'DV31' THEN 'DV-UD'
            WHEN 'XHDD' THEN 'DVHS' WHEN 'XHDV' THEN 'DVHS'
            WHEN 'DV41' THEN 'DVHSS' WHEN 'DV42' THEN 'DVHSS' WHEN 'XHSD' THEN 'DVHSS' WHEN 'XHSV' THEN 'DVHSS'
            WHEN 'ABAT' THEN 'AB' WHEN 'FRPT' THEN 'FR' WHEN 'FTZN' THEN 'FTZ' WHEN 'GINT' THEN 'GIT' WHEN 'HIST' THEN 'HT'
            WHEN 'M500' THEN 'EX366' WHEN 'POLL' THEN 'PC' WHEN 'SOLR' THEN 'SO' WHEN 'ABSO' THEN 'EX-XV' END AS exemption_code,
           CASE WHEN trim(ExemptionClass) = 'XXXXXX' THEN 'Placeholder' ELSE trim(ExemptionClass) END AS exemption_class,
           CASE WHEN regexp_full_match(trim(ExQualBeginDate), '[0-9]{8}') THEN CAST(try_strptime(trim(ExQualBeginDate), '%Y%m%d') AS DATE) END AS begin_date,
           CASE WHEN regexp_full_match(trim(ExQualEndDate), '[0-9]{8}') THEN CAST(try_strptime(trim(ExQualEndDate), '%Y%m%d') AS DATE) END AS end_date,
           trim(JurisdictionCode) AS unit, ExemptionQualifiedValue AS val, ExemptionQualifiedPercent AS pct
    FROM q WHERE coalesce(upper(trim(DeletedFlag)), '') <> 'Y'
), g AS (
    SELECT yr, PropertyKey, legacy_code, exemption_code, exemption_class, begin_date, end_date, unit,
           max(val) AS v, max(pct) AS p
    FROM m WHERE yr IS NOT NULL AND exemption_code IS NOT NULL AND unit <> '$ALL'
    GROUP BY ALL
)
SELECT yr AS year, PropertyKey AS property_key, legacy_code, exemption_code, unit AS unit_code,
       CASE WHEN coalesce(v > 0, false) THEN 'Value' ELSE 'Percent' END AS override_type,
       CAST(CASE WHEN coalesce(v > 0, false) THEN v END AS DECIMAL(18,2)) AS override_value,
       CAST(CASE WHEN NOT coalesce(v > 0, false) THEN coalesce(round(p, 2) * 100, 100) END AS DECIMAL(12,6)) AS override_percent
FROM g
