-- Earliest flag from 2019 on per property and description, complete when a later appraisal exists.
WITH codes AS (
    SELECT DISTINCT trim(FlagCategoryType) AS flag_type, trim(FlagCode) AS flag_code, nullif(trim(FlagDescription), '') AS description
    FROM code_record WHERE RecordKind = 'flag_code'
), e AS (
    SELECT PropertyKey, description, min(TRY_CAST(trim(TaxYear) AS INTEGER)) AS yr
    FROM property_record r LEFT JOIN codes c ON c.flag_type = upper(trim(r.FlagType)) AND c.flag_code = upper(trim(r.FlagCode))
    WHERE RecordKind = 'account_flag' AND TRY_CAST(trim(TaxYear) AS INTEGER) BETWEEN 2019 AND 2025 GROUP BY ALL
), la AS (
    SELECT PropertyKey,
           max(CASE WHEN regexp_full_match(trim(AppraisalDt), '[0-9]{8}') THEN CAST(try_strptime(trim(AppraisalDt), '%Y%m%d') AS DATE) END) AS latest
    FROM appraisal_account WHERE trim(JurisdictionType) = 'CAD' AND TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL GROUP BY PropertyKey
)
SELECT e.PropertyKey AS property_key, make_date(e.yr, 1, 1) AS active_date, 'Legacy' AS reason, e.description AS notes,
       coalesce(la.latest >= make_date(e.yr, 1, 1), false) AS completed
FROM e JOIN la ON la.PropertyKey = e.PropertyKey
