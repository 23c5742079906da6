-- Failed row checks of the account table, one row per version and check.
WITH r AS (
    SELECT *, regexp_replace(UndividedIntFrac, '[, \t' || chr(160) || ']', '', 'g') AS share_text FROM appraisal_account
), c AS (
    SELECT cID, PropertyKey, 'bad_year' AS check_name, TaxYear AS raw_value FROM r
    WHERE NOT coalesce(regexp_full_match(trim(TaxYear), '[0-9]{4}'), false)
    UNION ALL
    SELECT cID, PropertyKey, 'null_market', NULL FROM r WHERE TotalMarketVal IS NULL
    UNION ALL
    SELECT cID, PropertyKey, 'bad_share', UndividedIntFrac FROM r
    WHERE trim(coalesce(UndividedIntFrac, '')) <> ''
      AND NOT coalesce(regexp_full_match(trim(share_text), '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(trim(share_text) AS DECIMAL(18,6)) BETWEEN 0 AND 1, false)
    UNION ALL
    SELECT cID, PropertyKey, 'bad_date', AppraisalDt FROM r
    WHERE NOT (coalesce(trim(AppraisalDt), '') IN ('', '0')
               OR coalesce(regexp_full_match(trim(AppraisalDt), '[0-9]{8}') AND try_strptime(trim(AppraisalDt), '%Y%m%d') IS NOT NULL, false))
)
SELECT DISTINCT cID AS cid, PropertyKey AS property_key, check_name, raw_value FROM c
