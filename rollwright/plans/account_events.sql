-- Legacy account events from 2020 to 2025, dated by their override or else by the time of entry.
SELECT e.cID AS event_id, e.year, e.PropertyKey AS property_key, e.code AS event_code, nullif(trim(trim(trim(c.CCD_Description), '"')), '') AS description,
       coalesce(CASE WHEN regexp_full_match(trim(AccountEventOverrideDesc), '[0-9]{8}') THEN CAST(try_strptime(trim(AccountEventOverrideDesc), '%Y%m%d') AS DATE) END,
                CAST(try_strptime(left(trim(BeginningTs), 8), '%Y%m%d') AS DATE)) AS event_date,
       nullif(trim(UserCd), '') AS created_by
FROM (SELECT DISTINCT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, upper(trim(AccountEventCode)) AS code, PropertyKey, cID,
             AccountEventOverrideDesc, BeginningTs, UserCd FROM property_record WHERE RecordKind = 'account_event') e
LEFT JOIN (SELECT DISTINCT CCD_Code, CCD_Description FROM code_record WHERE RecordKind = 'common_code' AND CCD_Type = 'AEVCOD') c ON trim(c.CCD_Code) = e.code
WHERE e.year BETWEEN 2020 AND 2025
