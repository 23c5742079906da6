-- Typed dates, code and deletion flag of every qualification row.
SELECT cID AS cid, TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS year, PropertyKey AS property_key,
       upper(trim(ExemptionCode)) AS code,
       CASE WHEN regexp_full_match(trim(ExQualBeginDate), '[0-9]{8}') AND trim(ExQualBeginDate) <> '19000101' THEN CAST(try_strptime(trim(ExQualBeginDate), '%Y%m%d') AS DATE) END AS begin_date,
       CASE WHEN regexp_full_match(trim(ExQualEndDate), '[0-9]{8}') AND trim(ExQualEndDate) <> '19000101' THEN CAST(try_strptime(trim(ExQualEndDate), '%Y%m%d') AS DATE) END AS end_date,
       CASE WHEN regexp_full_match(trim(ExemptionApplicationDate), '[0-9]{8}') AND trim(ExemptionApplicationDate) <> '19000101' THEN CAST(try_strptime(trim(ExemptionApplicationDate), '%Y%m%d') AS DATE) END AS application_date,
       coalesce(upper(trim(DeletedFlag)) = 'Y', false) AS deleted
FROM exemption_qualify
WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) IS NOT NULL
